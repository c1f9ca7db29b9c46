"""Jobs that keep the fact current as files arrive, and rebuild it as of a past moment."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions.labels import label_month
from sheetlake.operators.analysis import rank_history
from sheetlake.operators import deliveries as V
from sheetlake.operators import history as H
from sheetlake.operators import star
from sheetlake.plans.lake import (FUNCTIONAL, Lake, committed_versions, read_parquet,
                                  write_parquet)
from sheetlake.session import ensure_checkpoint_dir
from sheetlake.sources import tables as T

# Files first arriving from this instant on are the "new" deliveries of an incremental run.
INCREMENTAL_CUT = datetime(2024, 1, 1, tzinfo=timezone.utc)
# The moment an audit rebuild reproduces: the end of June 2023, UTC.
AS_OF_MOMENT = datetime(2023, 6, 30, 23, 59, 59, 999999, tzinfo=timezone.utc)


def current_figures(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of the current-figures table, if any."""
    versions = committed_versions(spark, path)
    return read_parquet(spark, f"{path}/version={versions[-1]}") if versions else None


def upsert_latest(spark: SparkSession, batch: DataFrame, path: str, start: bool = False) -> None:
    """Merge candidate figures into the current-figures table stored at ``path``.

    Each merge writes a new whole version (``version=N``) next to the previous one, so a
    crash during the write leaves the last committed version current. With ``start`` the
    table is (re)started from this batch alone.
    """
    best = H.latest_figures(batch)
    versions = committed_versions(spark, path)
    current = current_figures(spark, path) if not start else None
    merged = H.merge_latest(current, best) if current is not None else best
    next_version = (versions[-1] + 1) if versions else 0
    write_parquet(merged, f"{path}/version={next_version}")


def latest_fact_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current figure per institution, period and product, newest delivery winning.

    The table in the functional zone starts from the files first arriving before the cut;
    the later deliveries are then merged into it. Merging is idempotent, so a rerun or a
    redelivered file changes nothing.
    """
    lake = Lake.of(spark, source=tables_dir)
    path = lake.path(FUNCTIONAL, "latest_figures")
    firsts = V.first_arrivals(T.report_files(spark, tables_dir))
    candidates = H.noticed_fact_rows(T.ranking_lines(spark, tables_dir), firsts)
    early = F.col("first_arrival") < F.lit(INCREMENTAL_CUT)
    upsert_latest(spark, candidates.where(early), path, start=True)
    upsert_latest(spark, candidates.where(~early), path)
    return current_figures(spark, path).select(*H.LATEST_COLUMNS)


def publish_new_files(spark: SparkSession, lines: DataFrame, published_path: str) -> None:
    """Append to the published fact the distinct fact rows it does not hold yet."""
    published = read_parquet(spark, published_path)
    added = H.new_fact_rows(star.fact_rows(lines), published)
    ensure_checkpoint_dir(spark)
    added.checkpoint(eager=True).write.mode("append").parquet(published_path)


def incremental_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the published fact with newly arrived files only.

    The fact as published before the cut is built first; the job then reads only the
    lines of files first arriving at or after the cut (or without a notice) and appends
    the rows not yet published. The result equals a full rebuild.
    """
    lake = Lake.of(spark, source=tables_dir)
    path = lake.path(FUNCTIONAL, "incremental_fact")
    firsts = V.first_arrivals(T.report_files(spark, tables_dir)).select("file_id", "first_arrival")
    lines = T.ranking_lines(spark, tables_dir).join(firsts, "file_id", "left")
    before = F.col("first_arrival") < F.lit(INCREMENTAL_CUT)
    write_parquet(star.star_fact(lines.where(before)), path)
    publish_new_files(spark, lines.where(~F.coalesce(before, F.lit(False))), path)
    return read_parquet(spark, path)


def fact_as_of(spark: SparkSession, tables_dir: str, moment: datetime = AS_OF_MOMENT) -> DataFrame:
    """The fact rebuilt from files that had first arrived by ``moment``."""
    firsts = (V.first_arrivals(T.report_files(spark, tables_dir))
              .where(F.col("first_arrival") <= F.lit(moment)).select("file_id"))
    return star.star_fact(T.ranking_lines(spark, tables_dir).join(firsts, "file_id", "left_semi"))


def institution_monthly_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each institution's balance per market, product and calendar month, across reports.

    Period labels arrive in several spellings and as date serials; keying by the month
    a label denotes turns the reports into one monthly time series per institution.
    """
    firsts = V.first_arrivals(T.report_files(spark, tables_dir))
    candidates = (H.noticed_fact_rows(T.ranking_lines(spark, tables_dir), firsts)
                  .join(firsts.select("file_id", "market"), "file_id"))
    return H.monthly_balances(candidates, label_month(F.col("periodo")))


def institution_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly place, share and change of every institution, per market and product."""
    return rank_history(institution_monthly_balances(spark, tables_dir))
