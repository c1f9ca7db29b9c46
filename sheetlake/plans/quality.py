"""Data-quality jobs over landed lines, the star and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.operators import quality as Q
from sheetlake.operators import star
from sheetlake.plans.lake import CURATED, Lake, read_parquet, write_parquet
from sheetlake.sources import tables as T


def sentinel_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.sentinel_profile(T.ranking_lines(spark, tables_dir))


def measure_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set aside lines whose measures cannot be typed; pass the rest on unchanged.

    The flagged lines are written once, in the folders ``quarantined=true`` and
    ``quarantined=false`` of ``checked_lines``, so one scan and one conversion give both sides.
    """
    path = Lake.of(spark, source=tables_dir).path(CURATED, "checked_lines")
    flagged = Q.flag_unreadable(T.ranking_lines(spark, tables_dir))
    write_parquet(flagged.withColumn("quarantined", F.col("bad_column").isNotNull()), path, "quarantined")
    return read_parquet(spark, path).where("quarantined = 'true'").select(*flagged.columns)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.duplicate_lines(T.ranking_lines(spark, tables_dir))


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.name_variants(T.ranking_lines(spark, tables_dir))


def period_label_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.period_label_profile(T.ranking_lines(spark, tables_dir))


def restated_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct balance counts and extremes do not change when duplicate fact rows are
    removed, so the typed rows are grouped directly, without the fact's own shuffle."""
    return Q.restated_figures(star.fact_rows(T.ranking_lines(spark, tables_dir)))


def bank_category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.bank_category_conflicts(star.star_banks(T.ranking_lines(spark, tables_dir)))


def share_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.share_total_check(star.typed_records(T.ranking_lines(spark, tables_dir)))


def rank_order_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.rank_order_check(star.typed_records(T.ranking_lines(spark, tables_dir)))


def file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notices without content and content without a notice."""
    content = (T.ranking_lines(spark, tables_dir).select("file_id")
               .unionByName(T.sheet_rows(spark, tables_dir).select("file_id"))
               .unionByName(T.delimited_texts(spark, tables_dir).select("file_id")))
    return Q.file_coverage(T.report_files(spark, tables_dir).select("file_id"), content)
