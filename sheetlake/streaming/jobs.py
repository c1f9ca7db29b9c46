"""Streaming jobs over the notice log: exactly-once ingest, current figures, arrival counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators import deliveries as V
from sheetlake.operators import history as H
from sheetlake.operators import star
from sheetlake.plans.lake import (CURATED, FUNCTIONAL, Lake, close_run, open_run, path_exists,
                                  read_parquet, state_of, write_parquet)
from sheetlake.sources import tables as T
from sheetlake.streaming.notices import (batch_path, latest_version, notice_stream, read_before,
                                         run_available, table_glob)


# Landed lines are staged once in this many folders by a hash of the file id, so a batch
# of new files reads only the folders that can hold them.
FILE_BUCKETS = 64


def file_bucket(file_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(file_id), F.lit(FILE_BUCKETS)).cast("int")


def stage_lines_by_bucket(lines: DataFrame, path: str) -> None:
    """Write landed lines once, partitioned by file bucket, for per-batch lookups.

    Rows are first gathered by bucket, so each folder gets few files; large buckets are split.
    """
    (lines.withColumn("file_bucket", file_bucket(F.col("file_id"))).hint("rebalance", "file_bucket")
     .write.mode("overwrite").partitionBy("file_bucket").parquet(path))


def lines_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The lines of the files in ``ids``.

    When ``lines`` carries a ``file_bucket`` partition column (see
    :func:`stage_lines_by_bucket`), the files' buckets are listed first -- at most
    ``FILE_BUCKETS`` values -- and the scan is pruned to those folders.
    """
    if "file_bucket" not in lines.columns:
        return lines.join(ids, "file_id", "left_semi")
    buckets = [r[0] for r in ids.select(file_bucket(F.col("file_id"))).distinct().collect()]
    return (lines.where(F.col("file_bucket").isin(buckets))
            .join(ids, "file_id", "left_semi").drop("file_bucket"))


def ingest_files(spark: SparkSession, notices_path: str, lines: DataFrame, out_path: str,
                 state_path: str, max_files_per_trigger: int | None = None) -> None:
    """Curate the lines of each newly notified file exactly once, appending per batch.

    State: ``<state>/ledger`` lists processed files per batch; ``<state>/checkpoint`` is
    the stream's progress. A notice of a file listed by an earlier batch is ignored.
    Each batch reads only its new files' lines (see :func:`lines_of`).
    """
    ledger = f"{state_path}/ledger"
    schema = spark.read.parquet(notices_path).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("file_id").distinct()
        seen = read_before(spark, ledger, batch_id)
        if seen is not None:
            ids = ids.join(seen.select("file_id"), "file_id", "left_anti")
        fresh = lines_of(lines, ids)
        write_parquet(star.curate(fresh), batch_path(out_path, batch_id))
        write_parquet(ids, batch_path(ledger, batch_id))

    run_available(notice_stream(spark, notices_path, schema, max_files_per_trigger), handle,
                  f"{state_path}/checkpoint")


def track_latest(spark: SparkSession, notices_path: str, lines: DataFrame, out_path: str,
                 state_path: str, max_files_per_trigger: int | None = None) -> None:
    """Keep the current figure per institution, period and product as notices stream in.

    Per batch: first arrivals are min-merged into ``<state>/arrivals``. Lines of files seen
    for the first time are merged into the current table (latest arrival wins). When a
    late notice moves an already-seen file's first arrival earlier, the keys that file
    touches are recomputed from all noticed files, so the result does not depend on the
    order notices are processed in. Each batch writes a whole table version under its id.
    """
    arrivals = f"{state_path}/arrivals"
    schema = spark.read.parquet(notices_path).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch_first = batch.groupBy("file_id").agg(F.min("arrived_at").alias("first_arrival"))
        before = read_before(spark, arrivals, batch_id)
        write_parquet(batch_first, batch_path(arrivals, batch_id))
        everything = read_before(spark, arrivals, batch_id + 1)
        firsts = everything.groupBy("file_id").agg(F.min("first_arrival").alias("first_arrival"))
        if before is not None:
            prev = before.groupBy("file_id").agg(F.min("first_arrival").alias("prev"))
            joined = batch_first.join(prev, "file_id", "left")
        else:
            joined = batch_first.withColumn("prev", F.lit(None).cast("timestamp"))
        new_ids = joined.where(F.col("prev").isNull()).select("file_id")
        moved_ids = joined.where(F.col("first_arrival") < F.col("prev")).select("file_id")

        current = latest_version(spark, out_path, batch_id)
        if current is not None and not moved_ids.isEmpty():
            moved_keys = (H.noticed_fact_rows(lines_of(lines, moved_ids), firsts)
                          .select(*H.LATEST_KEY).distinct())
            recomputed = H.latest_figures(
                H.noticed_fact_rows(lines.drop("file_bucket"), firsts)
                .join(moved_keys, list(H.LATEST_KEY), "left_semi"))
            current = (current.join(moved_keys, list(H.LATEST_KEY), "left_anti")
                       .unionByName(recomputed))
        batch_rows = H.noticed_fact_rows(lines_of(lines, new_ids), firsts)
        merged = (H.merge_latest(current, H.latest_figures(batch_rows)) if current is not None
                  else H.latest_figures(batch_rows))
        write_parquet(merged, batch_path(out_path, batch_id))

    run_available(notice_stream(spark, notices_path, schema, max_files_per_trigger), handle,
                  f"{state_path}/checkpoint")


def record_arrivals(spark: SparkSession, notices_path: str, state_path: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Record each batch's earliest notice per file; late notices are kept, never dropped."""
    arrivals = f"{state_path}/arrivals"
    schema = spark.read.parquet(notices_path).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("file_id").agg(F.min("arrived_at").alias("first_arrival"),
                                              F.max("product").alias("product"))
        write_parquet(firsts, batch_path(arrivals, batch_id))

    run_available(notice_stream(spark, notices_path, schema, max_files_per_trigger), handle,
                  f"{state_path}/checkpoint")


def arrival_counts_from(spark: SparkSession, state_path: str) -> DataFrame:
    """Files per product and UTC day of first arrival, over every recorded batch."""
    recorded = read_before(spark, f"{state_path}/arrivals")
    firsts = recorded.groupBy("file_id").agg(F.min("first_arrival").alias("first_arrival"),
                                             F.max("product").alias("product"))
    return V.arrival_counts(firsts)


def _staged_lines(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """The landed lines by file bucket; a resumed run finds them staged."""
    if not path_exists(spark, f"{path}/_SUCCESS"):
        stage_lines_by_bucket(T.ranking_lines(spark, tables_dir), path)
    return read_parquet(spark, path)


def stream_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the notice log and curate each notified file's lines exactly once.

    A stream that stopped goes on from its saved progress, in this process or another.
    """
    lake = Lake.of(spark, system="stream", source=tables_dir)
    run = open_run(spark, lake.scratch("ingest_open"), state_of(spark, tables_dir))
    lines = _staged_lines(spark, tables_dir, lake.scratch(f"ingest/{run}/lines"))
    out = lake.path(CURATED, f"ingested/{run}")
    ingest_files(spark, table_glob(tables_dir, "report_files"), lines, out, lake.scratch(f"ingest/{run}"))
    close_run(spark, lake.scratch("ingest_open"), run)
    return read_before(spark, out).select(*T.LINE_COLUMNS)


def stream_latest_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the notice log and maintain the current figures table; resumes like the ingest."""
    lake = Lake.of(spark, system="stream", source=tables_dir)
    run = open_run(spark, lake.scratch("latest_open"), state_of(spark, tables_dir))
    lines = _staged_lines(spark, tables_dir, lake.scratch(f"latest/{run}/lines"))
    out = lake.path(FUNCTIONAL, f"latest_figures/{run}")
    track_latest(spark, table_glob(tables_dir, "report_files"), lines, out, lake.scratch(f"latest/{run}"))
    close_run(spark, lake.scratch("latest_open"), run)
    return latest_version(spark, out).select(*H.LATEST_COLUMNS)


def stream_arrival_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the notice log and count files per product and UTC day of first arrival."""
    lake = Lake.of(spark, system="stream", source=tables_dir)
    run = open_run(spark, lake.scratch("arrivals_open"), state_of(spark, tables_dir))
    state = lake.scratch(f"arrivals/{run}")
    record_arrivals(spark, table_glob(tables_dir, "report_files"), state)
    close_run(spark, lake.scratch("arrivals_open"), run)
    return arrival_counts_from(spark, state)
