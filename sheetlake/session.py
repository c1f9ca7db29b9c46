"""Session settings and the shared folder used for lake zones and checkpoints."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "sheetlake.lake.root"
WAREHOUSE_DB_CONF = "sheetlake.warehouse.database"


def build_session(app_name: str = "sheetlake", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and timestamps read in UTC.

    AQE coalesces small shuffle partitions, splits skewed join partitions and turns a
    sort-merge join into a broadcast join when a side proves small at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    own = {k: v for k, v in (extra or {}).items() if not k.startswith("spark.")}
    conf.update({k: v for k, v in (extra or {}).items() if k.startswith("spark.")})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in own.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable.

    Reuses the checkpoint folder the session names; only when none is set, one is made
    inside the lake root, which is itself a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or lake_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake zones.

    Taken from ``sheetlake.lake.root`` when set, else a ``sheetlake`` folder inside the
    session's shared checkpoint folder, else one in the user's home folder on the default
    file system, which all machines of a cluster share.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        configuration = spark.sparkContext._jsc.hadoopConfiguration()
        files = spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(configuration)
        base = files.getHomeDirectory().toString()
    return base.rstrip("/") + "/sheetlake"


def warehouse_database(spark: SparkSession, location_root: str) -> str:
    """The configured database, else one of its own for each lake, so deliveries stay apart."""
    own = "dwh_" + hashlib.sha1(location_root.encode("utf-8")).hexdigest()[:10]
    return spark.conf.get(WAREHOUSE_DB_CONF, own)
