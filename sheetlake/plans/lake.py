"""Lake zones and their sinks.

One path configuration serves every stage:

    <root>/datalake/WORKLOAD/<system>/<name>     raw pipe-delimited text
    <root>/datalake/LANDING/<system>/<name>      Parquet, values as delivered
    <root>/datalake/CURATED/<system>/<name>      Parquet, missing-value marker replaced
    <root>/datalake/FUNCTIONAL/<system>/<name>   Parquet fact and dimensions

Every zone dataset is replaced whole on each write, never appended, so a rerun after a
stop leaves the same contents as one clean run.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.session import lake_root

RAW = "WORKLOAD"
LANDING = "LANDING"
CURATED = "CURATED"
FUNCTIONAL = "FUNCTIONAL"

# Functional-zone folder names of the fact and the two dimensions.
FACT_FOLDER = "captaciones_depositos"
BANKS_FOLDER = "bancos"
PERIODS_FOLDER = "periodo"

# Header line of delivered pipe-delimited report files, in field order.
REPORT_HEADER = ("BANCO", "CARTERA", "% DE PARTICIP.", "LUGAR RANKING", "Periodo", "Tipo Entidad")


def source_key(tables_dir: str) -> str:
    """A folder name for one delivered-tables folder: its last part and a short digest."""
    clean = tables_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    return f"{clean.rsplit('/', 1)[-1]}-{digest}"


@dataclass(frozen=True)
class Lake:
    root: str
    system: str = "banca"

    @classmethod
    def of(cls, spark: SparkSession, system: str = "banca", source: str | None = None) -> "Lake":
        """The lake of the session; with ``source``, the lake fed by that tables folder.

        Each delivered-tables folder gets its own lake under the root, so jobs over
        different deliveries never replace each other's datasets.
        """
        root = lake_root(spark)
        if source:
            root = f"{root}/{source_key(source)}"
        return cls(root, system)

    def path(self, zone: str, name: str) -> str:
        return f"{self.root}/datalake/{zone}/{self.system}/{name}"

    def scratch(self, name: str) -> str:
        """Working folder for job state (stream progress, merge staging)."""
        return f"{self.root}/work/{self.system}/{name}"


# Folders that one task fills side by side. Only rows of further folders are sorted first.
OPEN_FOLDERS = 8


@contextmanager
def folders_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Writes within fill several folders at once.

    Otherwise each task sorts all its rows by folder before it writes the first one, which takes
    memory and disk for whole rows of text. A number that the session sets itself is kept.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    if int(spark.conf.get(setting)) > 0:
        yield
        return
    spark.conf.set(setting, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def write_parquet(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace a zone dataset whole, in one folder per value of the partition columns."""
    with folders_side_by_side(df.sparkSession):
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(path)


# Names the folders of datasets kept apart by product. The product itself stays in the files:
# read back from a folder name, ``007`` would become 7 and an empty text NULL.
PRODUCT_FOLDER = "product_folder"


def write_by_product(df: DataFrame, path: str) -> None:
    """Replace a dataset of report lines whole, in one folder per product."""
    write_parquet(df.withColumn(PRODUCT_FOLDER, F.col("product")), path, PRODUCT_FOLDER)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a dataset folder exists, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (like Spark's own ``_SUCCESS``), replacing any old one."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(hpath, True).close()


def _children(spark: SparkSession, path: str):
    """The file system, and the folders and files directly under ``path`` (none if absent)."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, list(fs.listStatus(base)) if fs.exists(base) else []


def numbered(spark: SparkSession, path: str, name: str, complete: bool = True) -> list[int]:
    """Numbers N of the folders ``<name>=N`` under ``path``, in order.

    A folder is complete once its ``_SUCCESS`` marker is there, so with ``complete`` a write
    interrupted by a crash is never seen.
    """
    fs, children = _children(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return sorted(int(c.getPath().getName().partition("=")[2]) for c in children
                  if c.isDirectory() and c.getPath().getName().startswith(f"{name}=")
                  and (not complete or fs.exists(marker(c.getPath(), "_SUCCESS"))))


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` (folders ``version=N``) whose write completed."""
    return numbered(spark, path, "version")


def state_of(spark: SparkSession, folder: str) -> str:
    """Changes when a table in ``folder`` does: a digest of all tables' names, sizes, file counts and times."""
    fs, tables = _children(spark, folder)
    found = []
    for table in tables:
        size = fs.getContentSummary(table.getPath())
        changed = fs.getFileStatus(table.getPath()).getModificationTime()
        found.append((table.getPath().getName(), size.getLength(), size.getFileCount(), changed))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()[:12]


def open_run(spark: SparkSession, path: str, state: str = "") -> str:
    """The id of the run left open under ``path`` by a process that stopped, else of a new one.

    ``state`` describes the run's input; a run that began with other input is not taken up.
    """
    _, children = _children(spark, path)
    names = sorted(c.getPath().getName() for c in children if c.getPath().getName().startswith(f"run{state}-"))
    if names:
        return names[0]
    run_id = f"run{state}-{uuid.uuid4().hex}"
    touch(spark, f"{path}/{run_id}")
    return run_id


def close_run(spark: SparkSession, path: str, run_id: str) -> None:
    """Remove the mark that keeps a run open, at its end."""
    fs, _ = _children(spark, path)
    fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{run_id}"), False)


# Stands for a quoted empty field between parsing and the mapping back to an empty string. A
# value made of nothing but this character is written with one more of it, so that it differs.
_EMPTY = "\u0001"
_LONGEST_TEXT = (1 << 31) - 1


def write_delimited(df: DataFrame, path: str, header: bool = True,
                    folder_by: str | None = None) -> None:
    """Write pipe-delimited text that reads back unchanged, in a folder per value of ``folder_by`` if given.

    Values holding the separator, quotes or line breaks are quoted and inner quotes are
    doubled; white space around values is kept; NULL is an empty field and an empty string
    is written as ``""``.
    """
    df = df.select(*(F.when(F.col(f"`{c}`").rlike(f"^{_EMPTY}+$"), F.concat(F.col(f"`{c}`"), F.lit(_EMPTY)))
                     .otherwise(F.col(f"`{c}`")).alias(c) if kind == "string" else F.col(f"`{c}`") for c, kind in df.dtypes))
    if folder_by:
        df = df.withColumn(PRODUCT_FOLDER, F.col(folder_by))
    writer = (df.write.mode("overwrite")
              .option("header", header)
              .option("sep", "|")
              .option("quote", '"')
              .option("escape", '"')
              .option("nullValue", "")
              .option("emptyValue", '""')
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("encoding", "UTF-8"))
    if folder_by:
        writer = writer.partitionBy(PRODUCT_FOLDER)
    with folders_side_by_side(df.sparkSession):
        writer.csv(path)


def read_delimited(spark: SparkSession, path: str, schema: str, header: bool = True,
                   multiline: bool = True) -> DataFrame:
    """Read pipe-delimited text by position into a declared schema (never inferred).

    An empty field is NULL; a quoted one (``""``) is an empty string.

    ``multiline`` keeps quoted line breaks inside one value; such files cannot be split,
    so parallelism comes from many part files. Turn it off for one large file known to
    hold no quoted line breaks.
    """
    read = (spark.read.schema(schema)
            .option("header", header)
            .option("sep", "|")
            .option("quote", '"')
            .option("escape", '"')
            .option("emptyValue", _EMPTY)
            .option("multiLine", multiline)
            .option("enforceSchema", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    read = read.drop(PRODUCT_FOLDER)
    return read.withColumns({c: F.when(F.col(c).rlike(f"^{_EMPTY}+$"), F.substring(c, 2, _LONGEST_TEXT)).otherwise(F.col(c))
                             for c, kind in read.dtypes if kind == "string"})
