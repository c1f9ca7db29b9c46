"""Streaming jobs end equal to their batch counterparts, whatever order notices arrive in."""

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetlake.operators import deliveries as V
from sheetlake.operators import history as H
from sheetlake.operators import star as S
from sheetlake.sources import tables as T
from sheetlake.streaming import jobs
from tests.compare import assert_same_rows
from tests.conftest import dataset_dirs


def write_feed(spark, folder, chunks, reverse=True):
    """Split the notice log into ``chunks`` files, newest notices first when ``reverse``."""
    feed = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/notices"
    order = F.col("arrived_at").desc() if reverse else F.col("arrived_at").asc()
    notices = T.report_files(spark, folder).withColumn(
        "_chunk", F.ntile(chunks).over(Window.orderBy(order, "file_id")))
    for i in range(1, chunks + 1):
        (notices.where(F.col("_chunk") == i).drop("_chunk").coalesce(1)
         .write.mode("append").parquet(feed))
    return feed


def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.mark.parametrize("folder", dataset_dirs())
def test_stream_ingest_curates_each_noticed_file_once(spark, duck_for, folder):
    feed = write_feed(spark, folder, 3)
    base = scratch()
    jobs.ingest_files(spark, feed, T.ranking_lines(spark, folder), f"{base}/out", f"{base}/state",
                      max_files_per_trigger=1)
    got = spark.read.parquet(f"{base}/out").select(*T.LINE_COLUMNS)
    ref = duck_for(folder).execute(
        f"SELECT * FROM ({S.CURATED_LINES_SQL}) WHERE file_id IN (SELECT file_id FROM report_files)"
    ).fetchall()
    assert_same_rows(got, ref)


def test_stream_ingest_restart_neither_skips_nor_repeats(spark, duck_for):
    folder = dataset_dirs()[0]
    base = scratch()
    feed = base + "/feed"
    notices = T.report_files(spark, folder).withColumn(
        "_chunk", F.ntile(2).over(Window.orderBy("arrived_at", "file_id")))
    jobs.stage_lines_by_bucket(T.ranking_lines(spark, folder), f"{base}/lines")
    lines = spark.read.parquet(f"{base}/lines")
    notices.where("_chunk = 1").drop("_chunk").coalesce(1).write.mode("append").parquet(feed)
    jobs.ingest_files(spark, feed, lines, f"{base}/out", f"{base}/state")
    # the same run again with nothing new, then the rest of the log
    jobs.ingest_files(spark, feed, lines, f"{base}/out", f"{base}/state")
    notices.where("_chunk = 2").drop("_chunk").coalesce(1).write.mode("append").parquet(feed)
    jobs.ingest_files(spark, feed, lines, f"{base}/out", f"{base}/state")
    got = spark.read.parquet(f"{base}/out").select(*T.LINE_COLUMNS)
    ref = duck_for(folder).execute(
        f"SELECT * FROM ({S.CURATED_LINES_SQL}) WHERE file_id IN (SELECT file_id FROM report_files)"
    ).fetchall()
    assert_same_rows(got, ref)


@pytest.mark.parametrize("reverse", [True, False])
@pytest.mark.parametrize("folder", dataset_dirs())
def test_stream_latest_equals_batch_upsert(spark, duck_for, folder, reverse):
    feed = write_feed(spark, folder, 3, reverse=reverse)
    base = scratch()
    jobs.track_latest(spark, feed, T.ranking_lines(spark, folder), f"{base}/out",
                      f"{base}/state", max_files_per_trigger=1)
    last = spark.read.parquet(f"{base}/out").agg(F.max("batch_id")).collect()[0][0]
    got = spark.read.parquet(f"{base}/out/batch_id={last}").select(*H.LATEST_COLUMNS)
    ref = duck_for(folder).execute(H.LATEST_FACT_UPSERT_SQL).fetchall()
    assert_same_rows(got, ref)


@pytest.mark.parametrize("folder", dataset_dirs())
def test_stream_arrival_counts_count_late_notices(spark, duck_for, folder):
    feed = write_feed(spark, folder, 3)
    base = scratch()
    jobs.record_arrivals(spark, feed, base, max_files_per_trigger=1)
    ref = duck_for(folder).execute(V.STREAM_ARRIVAL_COUNTS_SQL).fetchall()
    assert_same_rows(jobs.arrival_counts_from(spark, base), ref)


@pytest.mark.parametrize("folder", dataset_dirs())
def test_stream_jobs_over_the_table(spark, duck_for, folder):
    ref = duck_for(folder).execute(V.STREAM_ARRIVAL_COUNTS_SQL).fetchall()
    assert_same_rows(jobs.stream_arrival_counts(spark, folder), ref)
    ref = duck_for(folder).execute(H.LATEST_FACT_UPSERT_SQL).fetchall()
    assert_same_rows(jobs.stream_latest_figures(spark, folder), ref)
