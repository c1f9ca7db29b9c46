import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("ranking_lines", "sheet_rows", "delimited_texts", "report_files", "report_layouts",
          "target_columns")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset_dirs() -> list[str]:
    """The smallest scale and the copy with nulls, repeated rows and repeated keys."""
    root = data_root()
    return [d for d in (f"{root}/sf0.001", f"{root}/odd") if os.path.isdir(d)]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]")
               .appName("sheetlake-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={scratch}")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    session.conf.set("sheetlake.lake.root", f"{scratch}/lake")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_for():
    cache = {}

    def connect(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
            cache[folder] = con
        return cache[folder]

    return connect
