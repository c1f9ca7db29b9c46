"""Workbook extraction jobs: delivered report sheets to long records and raw-zone text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetlake.functions import measures as M
from sheetlake.operators import grid
from sheetlake.plans.lake import (RAW, REPORT_HEADER, Lake, read_delimited, write_delimited,
                                  write_parquet)
from sheetlake.sources import tables as T

log = logging.getLogger(__name__)

RAW_FILE_COLUMN = "FILE_ID"
RAW_TEXT_SCHEMA = T.RAW_SCHEMA + ", file_id bigint, row_no int, period_no int"


def _annotated(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = grid.report_sheet_rows(T.sheet_rows(spark, tables_dir), T.report_files(spark, tables_dir))
    return grid.with_layout(rows, T.report_layouts(spark, tables_dir))


def workbook_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid of every delivered workbook's report sheet.

    Workbooks lacking it are written, all of them, to ``missing_report_sheets`` in the raw zone.
    """
    write_parquet(missing_sheets(spark, tables_dir),
                  Lake.of(spark, source=tables_dir).path(RAW, "missing_report_sheets"))
    sheets, files = T.sheet_rows(spark, tables_dir), T.report_files(spark, tables_dir)
    return grid.report_sheet_rows(sheets, files).select("file_id", "row_no", "cells")


def missing_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks whose report sheet is absent, naming the file and the sheet looked for."""
    return grid.missing_report_sheets(T.sheet_rows(spark, tables_dir),
                                      T.report_files(spark, tables_dir))


def skip_preamble(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = grid.report_sheet_rows(T.sheet_rows(spark, tables_dir), T.report_files(spark, tables_dir))
    return grid.skip_preamble(rows, T.report_layouts(spark, tables_dir))


def slice_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.slice_sections(_annotated(spark, tables_dir))


def attach_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.period_labels(_annotated(spark, tables_dir))


def attach_section_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.section_titles(_annotated(spark, tables_dir))


def unpivot_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.unpivot_periods(_annotated(spark, tables_dir))


def extract_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All report sheets of both products, any layout, as long records in one pass."""
    return grid.extract_sections(_annotated(spark, tables_dir))


def report_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.report_order(extract_sections(spark, tables_dir))


def sheet_shape_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.sheet_problems(T.sheet_rows(spark, tables_dir), T.report_files(spark, tables_dir),
                               T.report_layouts(spark, tables_dir))


def layout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.layout_problems(T.report_layouts(spark, tables_dir))


def _report_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.report_sheet_rows(T.sheet_rows(spark, tables_dir), T.report_files(spark, tables_dir))


def shifted_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections that fixed offsets would misread, with the row where each really starts."""
    return grid.shifted_sections(grid.section_places(_report_rows(spark, tables_dir), T.report_layouts(spark, tables_dir)))


RESCUED_SCHEMA = RAW_TEXT_SCHEMA + ", section_no int, product string"


def rescue_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of workbooks whose sections moved, written to the raw zone like all extracted text."""
    path = Lake.of(spark, source=tables_dir).path(RAW, "rescued")
    records = grid.rescued_records(_report_rows(spark, tables_dir), T.report_layouts(spark, tables_dir))
    write_delimited(raw_text_frame(records, F.col("section_no").alias("SECTION_NO"), F.col("product").alias("PRODUCT")),
                    path, folder_by="PRODUCT")
    return read_delimited(spark, path, RESCUED_SCHEMA).select(*grid.EXTRACT_COLUMNS)


def workbook_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return grid.workbook_profile(T.sheet_rows(spark, tables_dir), T.report_files(spark, tables_dir))


def raw_text_frame(records: DataFrame, *keep: str) -> DataFrame:
    """Long records in raw-text field order, headed as delivered report files are.

    The workbook's id, sheet row and period number follow as trailing fields: readers
    that bind six fields by position drop them, and the landing step uses the id to keep
    each record's file.
    """
    return records.select(*[F.col(c).alias(h) for c, h in zip(T.RAW_COLUMNS, REPORT_HEADER)],
                          F.col("file_id").alias(RAW_FILE_COLUMN),
                          F.col("row_no").alias("ROW_NO"), F.col("period_no").alias("PERIOD_NO"),
                          *keep)


def extract_product(spark: SparkSession, tables_dir: str, product: str,
                    lake: Lake | None = None) -> DataFrame:
    """Extract one product's workbooks and write them as raw-zone pipe-delimited text.

    Unreadable workbooks are written, with their problem, to ``<product>_rejected`` in the
    raw zone, and their number is logged. Returns the long records of the readable workbooks, as
    read back from the written text.
    """
    lake = lake or Lake.of(spark, source=tables_dir)
    files = T.report_files(spark, tables_dir).where(F.col("product") == product)
    sheets = T.sheet_rows(spark, tables_dir)
    layouts = T.report_layouts(spark, tables_dir)
    annotated = grid.with_layout(grid.report_sheet_rows(sheets, files), layouts)
    records = (grid.extract_sections(annotated)
               .select("file_id", *T.RAW_COLUMNS, "row_no", "period_no"))
    write_delimited(raw_text_frame(records), lake.path(RAW, product))
    problems = grid.sheet_problems(sheets, files, layouts)
    rejected = lake.path(RAW, f"{product}_rejected")
    write_parquet(problems, rejected)
    if count := spark.read.parquet(rejected).count():
        log.warning("%d workbooks of %s rejected, listed in %s", count, product, rejected)
    return (read_delimited(spark, lake.path(RAW, product), RAW_TEXT_SCHEMA)
            .select("file_id", *T.RAW_COLUMNS, "row_no", "period_no"))


def extract_deposits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_product(spark, tables_dir, "depositos")


def extract_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_product(spark, tables_dir, "colocaciones")


def rank_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Institutions whose rank differs between the first and last period of one report."""
    wide = grid.first_last_periods(_annotated(spark, tables_dir))
    first, last = M.rank("first_ranking"), M.rank("last_ranking")
    return (wide.select("file_id", "row_no", "banco", "tipo_entidad",
                        first.alias("first_rank"), last.alias("last_rank"))
            .where(F.col("banco").isNotNull() & (F.col("first_rank") > 0)
                   & (F.col("last_rank") > 0) & (F.col("first_rank") != F.col("last_rank")))
            .withColumn("places_gained", F.col("first_rank") - F.col("last_rank")))


def balance_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of each institution's balance from the first to the last period of one report."""
    wide = grid.first_last_periods(_annotated(spark, tables_dir))
    return (wide.select("file_id", "row_no", "banco", "product",
                        M.balance("first_cartera").alias("first_monto"),
                        M.balance("last_cartera").alias("last_monto"))
            .where(F.col("banco").isNotNull() & (F.col("first_monto") > 0)
                   & F.col("last_monto").isNotNull())
            .withColumn("growth", F.col("last_monto").cast("double")
                        / F.col("first_monto").cast("double") - F.lit(1.0)))


def report_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected, present and blank body rows per workbook section, to flag cut reports."""
    files = T.report_files(spark, tables_dir)
    rows = grid.report_sheet_rows(T.sheet_rows(spark, tables_dir), files)
    return grid.report_completeness(rows, files, T.report_layouts(spark, tables_dir))
