"""Access to the delivered tables, stored as one Parquet dataset per table in a folder.

Tables:
    ranking_lines    landed report lines, six strings bound by position plus file and product
    sheet_rows       decoded workbook sheets, one row per sheet row, cells as text
    delimited_texts  delivered pipe-delimited files, one row per file with its whole text
    report_files     delivery log: one row per notice of a file arriving in the raw zone
    report_layouts   report layouts: one row per layout and section (configuration)
    target_columns   warehouse column declarations (configuration)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_COLUMNS = ("banco", "cartera", "participacion", "ranking", "periodo", "tipo_entidad")
RAW_SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)
LINE_COLUMNS = ("file_id",) + RAW_COLUMNS + ("product",)


# Declared schemas of the delivered tables. Reading with a declared schema skips the
# footer-reading job Spark otherwise runs to infer one, which matters over many files.
SCHEMAS = {
    "ranking_lines": "file_id bigint, product string, " + RAW_SCHEMA,
    "sheet_rows": "file_id bigint, sheet_name string, row_no int, cells array<string>",
    "delimited_texts": "file_id bigint, body string",
    "report_files": ("file_id bigint, path string, format string, product string, market string, "
                     "report_month date, sheet_name string, layout string, arrived_at timestamp, "
                     "size_bytes bigint, checksum string"),
    "report_layouts": ("layout string, product string, sheet_name string, skip_rows int, "
                       "header_row int, section_no int, section_title string, title_row int, "
                       "body_rows int"),
    "target_columns": ("table_name string, position int, column_name string, data_type string, "
                       "required boolean, source_folder string, load_order int"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one delivered table; Catalyst prunes columns and pushes filters into the scan."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def ranking_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed report lines in the column order used throughout the library."""
    return read_table(spark, folder, "ranking_lines").select(*LINE_COLUMNS)


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def delimited_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "delimited_texts")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_files")


def report_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_layouts")


def target_columns(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "target_columns")
