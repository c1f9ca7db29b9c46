"""Landing-to-functional jobs: curate landed lines, build and store the star."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators import star
from sheetlake.plans.lake import (BANKS_FOLDER, CURATED, FACT_FOLDER, FUNCTIONAL, PERIODS_FOLDER,
                                  Lake, path_exists, read_parquet, write_by_product,
                                  write_parquet)
from sheetlake.sources import tables as T


def curate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the missing-value marker and store the curated zone, one folder per product."""
    lake = Lake.of(spark, source=tables_dir)
    path = lake.path(CURATED, "lines")
    write_by_product(star.curate(T.ranking_lines(spark, tables_dir)), path)
    return read_parquet(spark, path).select(*T.LINE_COLUMNS)


def typed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.typed_records(T.ranking_lines(spark, tables_dir))


def _store(spark: SparkSession, tables_dir: str, df: DataFrame, folder: str) -> DataFrame:
    path = Lake.of(spark, source=tables_dir).path(FUNCTIONAL, folder)
    write_parquet(df, path)
    return read_parquet(spark, path)


def star_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the fact from landed lines and store it in the functional zone."""
    lines = T.ranking_lines(spark, tables_dir)
    return _store(spark, tables_dir, star.star_fact(lines), FACT_FOLDER)


def star_banks(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = T.ranking_lines(spark, tables_dir)
    return _store(spark, tables_dir, star.star_banks(lines), BANKS_FOLDER)


def star_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = T.ranking_lines(spark, tables_dir)
    return _store(spark, tables_dir, star.star_periods(lines), PERIODS_FOLDER)


def fact_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_lineage(T.ranking_lines(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten fact rows in a fixed order, for a quick look after a stage."""
    return star.preview(star.star_fact(T.ranking_lines(spark, tables_dir)), 10)


def zone_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per zone and product of what is stored: landed lines, curated lines, the star.

    Zones that were never stored are built first; stored ones are counted as they are, so a
    row lost on the way shows as a difference.
    """
    lake = Lake.of(spark, source=tables_dir)
    jobs = {lake.path(CURATED, "lines"): curate_records, lake.path(FUNCTIONAL, FACT_FOLDER): star_fact,
            lake.path(FUNCTIONAL, BANKS_FOLDER): star_banks, lake.path(FUNCTIONAL, PERIODS_FOLDER): star_periods}
    for path, job in jobs.items():
        if not path_exists(spark, f"{path}/_SUCCESS"):
            job(spark, tables_dir)
    curated, fact, banks, periods = (read_parquet(spark, path) for path in jobs)
    rows = F.count("*").alias("rows")
    by_product = (("landing", T.ranking_lines(spark, tables_dir), "product"), ("curated", curated, "product"),
                  ("fact", fact, "tipoproducto"))
    counts = [df.groupBy(F.col(column).alias("product")).agg(rows).select(F.lit(zone).alias("zone"), "product", "rows")
              for zone, df, column in by_product]
    counts += [df.agg(rows).select(F.lit(zone).alias("zone"), F.lit(None).cast("string").alias("product"), "rows")
               for zone, df in (("banks", banks), ("periods", periods))]
    return reduce(DataFrame.unionByName, counts)
