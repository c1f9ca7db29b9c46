"""Lake plumbing: per-source folders, committed versions, job resolution from the shell."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sheetlake.__main__ import resolve
from sheetlake.plans import star
from sheetlake.plans.lake import (Lake, committed_versions, read_delimited, read_parquet, source_key, touch,
                                  write_by_product, write_delimited)


def test_each_tables_folder_gets_its_own_lake(spark):
    a = Lake.of(spark, source="/data/a/sf0.01")
    b = Lake.of(spark, source="/data/b/sf0.01")
    assert a.root != b.root
    assert a.root.endswith(source_key("/data/a/sf0.01"))
    assert source_key("/data/a/sf0.01/") == source_key("/data/a/sf0.01")


def test_only_committed_versions_are_read(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    spark.range(3).write.parquet(f"{base}/version=0")
    spark.range(5).write.parquet(f"{base}/version=1")
    # a version whose write never committed: files but no _SUCCESS marker
    os.makedirs(f"{base}/version=2")
    with open(f"{base}/version=2/part-00000.parquet", "wb") as f:
        f.write(b"partial")
    assert committed_versions(spark, base) == [0, 1]
    assert committed_versions(spark, base + "-absent") == []


def test_touch_creates_marker(spark):
    from sheetlake.plans.lake import path_exists
    marker = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/runs/r1/raw"
    assert not path_exists(spark, marker)
    touch(spark, marker)
    touch(spark, marker)
    assert path_exists(spark, marker)


def test_jobs_resolve_by_module_path():
    assert resolve("plans.star.star_fact") is star.star_fact
    with pytest.raises(SystemExit):
        resolve("star_fact")


@pytest.mark.parametrize("as_text", [False, True])
def test_rows_go_to_their_product_folder_as_they_come(spark, as_text):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"

    @F.udf("string")
    def files_begun(_):
        return str(sum(len(files) for _, _, files in os.walk(path)))

    lines = (spark.range(0, 30_000, 1, 1).withColumn("product", F.concat(F.lit("p"), F.col("id") % 3))
             .withColumn("text", F.repeat(F.lit("x"), 200)).withColumn("begun", files_begun("text")))
    if as_text:
        write_delimited(lines, path, folder_by="product")
        back = read_delimited(spark, path, "id bigint, product string, text string, begun string")
    else:
        write_by_product(lines, path)
        back = read_parquet(spark, path)
    assert back.groupBy("product").count().orderBy("product").collect() == [("p0", 10_000), ("p1", 10_000), ("p2", 10_000)]
    # the last rows were made after the first ones had reached the files of all three folders
    assert back.agg(F.max(F.col("begun").cast("int"))).first()[0] >= 3


def test_more_products_than_open_folders_are_all_kept(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lines"
    write_by_product(spark.range(0, 1000, 1, 1).select("id", (F.col("id") % 50).cast("string").alias("product")), path)
    back = read_parquet(spark, path)
    assert back.select("id").distinct().count() == back.count() == 1000
    assert back.where("product <> cast(id % 50 as string) or product <> cast(product_folder as string)").count() == 0
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
