"""Jobs over the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.operators import deliveries as V
from sheetlake.sources import tables as T


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.redelivered_files(T.report_files(spark, tables_dir))


def late_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.late_files(T.report_files(spark, tables_dir), 45)


def missing_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.missing_reports(T.report_files(spark, tables_dir))


def delivery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.delivery_lag_quantiles(T.report_files(spark, tables_dir))
