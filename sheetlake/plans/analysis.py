"""Analysis jobs over typed lines and the published fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.operators import analysis as A
from sheetlake.operators import star
from sheetlake.sources import tables as T


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.typed_records(T.ranking_lines(spark, tables_dir))


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_fact(T.ranking_lines(spark, tables_dir))


def _fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fact rows before deduplication.

    For reports built only from maxima, minima, distinct counts or membership, the
    duplicates the fact removes change nothing, so those reports skip its shuffle.
    """
    return star.fact_rows(T.ranking_lines(spark, tables_dir))


def recomputed_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recomputed_shares(_typed(spark, tables_dir))


def recomputed_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.recomputed_ranks(_typed(spark, tables_dir))


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.category_totals(_typed(spark, tables_dir))


def market_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.market_concentration(_typed(spark, tables_dir))


def top_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.top_institutions(_fact_rows(spark, tables_dir), 10)


def loan_deposit_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.loan_deposit_ratio(_fact_rows(spark, tables_dir))


def single_product_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.single_product_institutions(_fact_rows(spark, tables_dir))


def approx_distinct_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_distinct_institutions(_fact_rows(spark, tables_dir))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_balance_quantiles(_fact(spark, tables_dir))
