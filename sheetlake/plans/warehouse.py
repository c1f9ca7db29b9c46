"""Publishing the functional zone to catalog tables.

Table declarations come from configuration rows (table, position, column, type, required
flag, functional-zone folder, load order). Spark's Parquet tables accept ``NOT NULL`` in
DDL but do not enforce it, so required columns are checked here, on all three results,
before any table is touched: one NULL anywhere refuses the whole load and leaves every
table as it was.

A load writes all tables into one new folder, ``warehouse/version=N``, marks it complete and
only then points the catalog's tables at it. The folders outlive the process: a later one,
whose catalog may be empty, takes up the newest complete version. A load that stopped half
way is never read.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from sheetlake.plans.lake import numbered, touch
from sheetlake.session import warehouse_database


class SchemaMismatch(RuntimeError):
    """An existing catalog table does not have the declared columns."""


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str, bool], ...]   # (column, type, required) by position
    source_folder: str
    load_order: int

    @property
    def column_names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def required(self) -> list[str]:
        return [c for c, _, req in self.columns if req]

    def ddl(self) -> str:
        return ", ".join(f"`{c}` {t}" for c, t, _ in self.columns)


def table_specs(target_columns: DataFrame) -> list[TableSpec]:
    """Declared tables in load order, from the configuration table of their columns."""
    rows = target_columns.distinct().collect()
    by_table: dict[str, list] = {}
    for r in rows:
        by_table.setdefault(r.table_name, []).append(r)
    specs = []
    for name, cols in by_table.items():
        cols.sort(key=lambda r: r.position)
        specs.append(TableSpec(name, tuple((r.column_name, r.data_type, bool(r.required))
                                           for r in cols),
                               cols[0].source_folder, cols[0].load_order))
    specs.sort(key=lambda s: (s.load_order, s.name))
    return specs


def required_null_counts(specs: list[TableSpec], sources: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, null_values) for every required column; one pass per result."""
    parts = []
    for spec in specs:
        cols = spec.required
        if not cols:
            continue
        counts = sources[spec.source_folder].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(counts.unpivot([], cols, "column_name", "null_values")
                     .select(F.lit(spec.name).alias("table_name"), "column_name", "null_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _versions(location_root: str) -> str:
    return f"{location_root}/warehouse"


def _lies_in(spark: SparkSession, table: str, folder: str) -> bool:
    """Whether a table's files are in ``folder``."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return any(r.data_type.startswith(files.makeQualified(base).toString() + "/") for r in details)


def create_tables(spark: SparkSession, specs: list[TableSpec], location_root: str, loaded: bool = False) -> None:
    """Create each declared table if absent, over the newest complete version's files.

    Fails, naming the table, if an existing table or existing files have other columns than
    declared. Without any complete version, an empty one is written first. A table that was
    made elsewhere keeps its files and rows until a load replaces them (``loaded``).
    """
    versions = _versions(location_root)
    complete = numbered(spark, versions, "version")
    if not complete:
        complete = [write_version(spark, specs, {}, location_root)]
    database = warehouse_database(spark, location_root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location_root}/databases/{database}'")
    for spec in specs:
        table, folder = f"{database}.{spec.name}", f"{versions}/version={complete[-1]}/{spec.name}"
        declared = [(c, t) for c, t, _ in spec.columns]
        known = spark.catalog.tableExists(table)
        for found in ([spark.table(table)] if known else []) + [spark.read.parquet(folder)]:
            actual = [(f.name, f.dataType.simpleString()) for f in found.schema]
            if actual != declared:
                raise SchemaMismatch(f"table {table} has columns {actual}, declared {declared}")
        if known and (loaded or _lies_in(spark, table, versions)):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(table)
        elif not known:
            spark.sql(f"CREATE TABLE {table} ({spec.ddl()}) USING parquet LOCATION '{folder}'")


def write_version(spark: SparkSession, specs: list[TableSpec], sources: dict[str, DataFrame],
                  location_root: str) -> int:
    """Write every table into a new version folder and mark it complete; returns its number.

    A table without a source is written empty.
    """
    versions = _versions(location_root)
    number = max(numbered(spark, versions, "version", complete=False), default=0) + 1
    for spec in specs:
        rows = sources.get(spec.source_folder)
        if rows is None:
            rows = spark.createDataFrame([], spec.ddl())
        rows.select(*spec.column_names).write.parquet(f"{versions}/version={number}/{spec.name}")
    touch(spark, f"{versions}/version={number}/_SUCCESS")
    return number


def catalog_columns(spark: SparkSession, specs: list[TableSpec], location_root: str) -> DataFrame:
    """The columns of each declared table as the catalog reports them."""
    rows, database = [], warehouse_database(spark, location_root)
    for spec in specs:
        for i, f in enumerate(spark.table(f"{database}.{spec.name}").schema, start=1):
            rows.append((spec.name, i, f.name, f.dataType.simpleString()))
    schema = "table_name string, position int, column_name string, data_type string"
    return spark.createDataFrame(rows, schema)


PUBLISH_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("null_values", LongType()),
    StructField("published", BooleanType()),
    StructField("loaded_rows", LongType()),
])


def load_tables(spark: SparkSession, specs: list[TableSpec], sources: dict[str, DataFrame],
                location_root: str) -> dict[str, int]:
    """Replace the rows of every table, in load order, and count them as the catalog finds them.

    Tables that exist with other columns than declared refuse the load before anything is
    written.
    """
    create_tables(spark, specs, location_root)
    write_version(spark, specs, sources, location_root)
    create_tables(spark, specs, location_root, loaded=True)
    database = warehouse_database(spark, location_root)
    return {s.name: spark.table(f"{database}.{s.name}").count() for s in specs}


def complete_rows(spec: TableSpec, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A table's rows without a NULL in any required column, each once, and the rows set aside."""
    rows = source.select(*spec.column_names)
    if set(spec.column_names) != set(source.columns):
        rows = rows.distinct()
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in spec.required], F.lit(False))
    return rows.where(~missing), rows.where(missing)


def table_rows(spark: SparkSession, specs: list[TableSpec], location_root: str) -> DataFrame:
    """Rows of all tables under ``table_name``, also in a process that did not load them."""
    create_tables(spark, specs, location_root)
    database = warehouse_database(spark, location_root)
    tables = [spark.table(f"{database}.{s.name}").select(F.lit(s.name).alias("table_name"), "*") for s in specs]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)


def publish(spark: SparkSession, specs: list[TableSpec], sources: dict[str, DataFrame],
            location_root: str) -> DataFrame:
    """Check, then create and load every table in load order; report per table."""
    nulls = {r.table_name: r.n for r in required_null_counts(specs, sources)
             .groupBy("table_name").agg(F.sum("null_values").alias("n")).collect()}
    ok = all((nulls.get(s.name) or 0) == 0 for s in specs)
    loaded: dict[str, int | None] = {s.name: None for s in specs}
    if ok:
        loaded |= load_tables(spark, specs, sources, location_root)
    rows = [(s.name, int(nulls.get(s.name) or 0), ok, loaded[s.name]) for s in specs]
    return spark.createDataFrame(rows, PUBLISH_SCHEMA)
