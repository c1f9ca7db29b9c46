"""The published star: one fact and two dimensions built from landed report lines.

The fact keeps each institution's balance, share and rank per period and product as exact
decimals. Rows are deduplicated *after* typing and after dropping the category and the
file, so rows that differ only in those ways collapse, while rows of different products
never do. Text columns are kept exactly (no trimming, no case folding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions import measures as M

FACT_COLUMNS = ("banco", "monto", "participacion", "ranking", "periodo", "tipoproducto")


def fact_rows(lines: DataFrame) -> DataFrame:
    """Map landed lines to typed fact rows, one per input line (duplicates kept)."""
    return lines.select(
        "banco",
        M.balance("cartera").alias("monto"),
        M.share("participacion").alias("participacion"),
        M.rank("ranking").alias("ranking"),
        "periodo",
        F.col("product").alias("tipoproducto"),
    )


def star_fact(lines: DataFrame) -> DataFrame:
    """Distinct typed fact rows; NULLs compare equal.

    ``distinct`` plans a partial aggregate before the exchange, so repeated lines and hot
    keys are collapsed map-side before they shuffle.
    """
    return fact_rows(lines).distinct()


def star_banks(lines: DataFrame) -> DataFrame:
    """Every distinct (banco, tipo_entidad) pair; a name under two categories gives two rows."""
    return lines.select("banco", "tipo_entidad").distinct()


def star_periods(lines: DataFrame) -> DataFrame:
    """Every distinct period label, kept as opaque text."""
    return lines.select("periodo").distinct()


def typed_records(lines: DataFrame) -> DataFrame:
    """Every line with typed measures, repeats kept: the base of the analysis jobs."""
    return lines.select(
        "file_id", "product", "banco",
        M.balance("cartera").alias("monto"),
        M.share("participacion").alias("participacion"),
        M.rank("ranking").alias("ranking"),
        "periodo", "tipo_entidad",
    )


def curate(lines: DataFrame) -> DataFrame:
    """Replace the missing-value marker in the three measures; every row and column kept."""
    return M.clean_measures(lines)


def fact_lineage(lines: DataFrame) -> DataFrame:
    """Each distinct fact row with the ascending, distinct ids of the files that carry it.

    One aggregate: file ids are collected as a set with a map-side partial step, so the
    list per fact row is bounded by the number of files, never by repeated lines.
    """
    mapped = lines.select(
        "banco",
        M.balance("cartera").alias("monto"),
        M.share("participacion").alias("participacion"),
        M.rank("ranking").alias("ranking"),
        "periodo",
        F.col("product").alias("tipoproducto"),
        "file_id",
    )
    return (mapped.groupBy(*FACT_COLUMNS)
            .agg(F.sort_array(F.collect_set("file_id")).alias("file_ids")))


def preview(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` fact rows in a fixed order: product, period, name, then measures.

    Ascending with NULLs first; strings compare by code point (Spark's binary UTF-8 order).
    ``orderBy`` + ``limit`` plans a top-k per partition, so only ``n`` rows per task move.
    """
    return fact.orderBy(*[F.col(c).asc_nulls_first() for c in
                          ("tipoproducto", "periodo", "banco", "monto", "participacion",
                           "ranking")]).limit(n)


# Reference SQL (DuckDB, views named as the delivered tables) for the star and its helpers.
STAR_FACT_SQL = """
SELECT DISTINCT banco,
       TRY_CAST(replace(cartera, '- - -', '0') AS DECIMAL(10,2)) AS monto,
       TRY_CAST(replace(participacion, '- - -', '0') AS DECIMAL(10,4)) AS participacion,
       TRY_CAST(replace(ranking, '- - -', '0') AS DECIMAL(10,2)) AS ranking,
       periodo,
       product AS tipoproducto
FROM ranking_lines
"""

STAR_BANKS_SQL = "SELECT DISTINCT banco, tipo_entidad FROM ranking_lines"

STAR_PERIODS_SQL = "SELECT DISTINCT periodo FROM ranking_lines"

TYPED_RECORDS_SQL = """
SELECT file_id, product, banco,
       TRY_CAST(replace(cartera, '- - -', '0') AS DECIMAL(10,2)) AS monto,
       TRY_CAST(replace(participacion, '- - -', '0') AS DECIMAL(10,4)) AS participacion,
       TRY_CAST(replace(ranking, '- - -', '0') AS DECIMAL(10,2)) AS ranking,
       periodo, tipo_entidad
FROM ranking_lines
"""

CURATED_LINES_SQL = """
SELECT file_id, banco,
       replace(cartera, '- - -', '0') AS cartera,
       replace(participacion, '- - -', '0') AS participacion,
       replace(ranking, '- - -', '0') AS ranking,
       periodo, tipo_entidad, product
FROM ranking_lines
"""

FACT_LINEAGE_SQL = f"""
SELECT banco, monto, participacion, ranking, periodo, tipoproducto,
       list_sort(list(DISTINCT file_id)) AS file_ids
FROM (
  SELECT banco,
         TRY_CAST(replace(cartera, '- - -', '0') AS DECIMAL(10,2)) AS monto,
         TRY_CAST(replace(participacion, '- - -', '0') AS DECIMAL(10,4)) AS participacion,
         TRY_CAST(replace(ranking, '- - -', '0') AS DECIMAL(10,2)) AS ranking,
         periodo, product AS tipoproducto, file_id
  FROM ranking_lines)
GROUP BY ALL
"""

PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({STAR_FACT_SQL}) f
ORDER BY tipoproducto COLLATE "C" ASC NULLS FIRST, periodo COLLATE "C" ASC NULLS FIRST,
         banco COLLATE "C" ASC NULLS FIRST, monto ASC NULLS FIRST,
         participacion ASC NULLS FIRST, ranking ASC NULLS FIRST
LIMIT 10
"""

NOTICED_CURATED_LINES_SQL = f"""
SELECT * FROM ({CURATED_LINES_SQL}) WHERE file_id IN (SELECT file_id FROM report_files)
"""

ZONE_ROW_COUNTS_SQL = f"""
SELECT 'landing' AS zone, product, count(*) AS rows FROM ranking_lines GROUP BY product
UNION ALL SELECT 'curated', product, count(*) FROM ranking_lines GROUP BY product
UNION ALL SELECT 'fact', tipoproducto, count(*) FROM ({STAR_FACT_SQL}) GROUP BY tipoproducto
UNION ALL SELECT 'banks', NULL, count(*) FROM ({STAR_BANKS_SQL})
UNION ALL SELECT 'periods', NULL, count(*) FROM ({STAR_PERIODS_SQL})
"""

_FACT_NULLS = " UNION ALL ".join(
    f"SELECT 'captaciones_depositos' AS src, '{c}' AS col, count(*) FILTER (WHERE {c} IS NULL) AS n "
    f"FROM ({STAR_FACT_SQL})" for c in FACT_COLUMNS)

REQUIRED_COLUMNS_SQL = f"""
WITH counts AS (
  {_FACT_NULLS}
  UNION ALL SELECT 'bancos', 'banco', count(*) FILTER (WHERE banco IS NULL) FROM ({STAR_BANKS_SQL})
  UNION ALL SELECT 'bancos', 'tipo_entidad', count(*) FILTER (WHERE tipo_entidad IS NULL)
            FROM ({STAR_BANKS_SQL})
  UNION ALL SELECT 'periodo', 'periodo', count(*) FILTER (WHERE periodo IS NULL)
            FROM ({STAR_PERIODS_SQL}))
SELECT t.table_name, t.column_name, c.n AS null_values
FROM target_columns t JOIN counts c ON c.src = t.source_folder AND c.col = t.column_name
WHERE t.required
"""

PUBLISH_WAREHOUSE_SQL = f"""
WITH nulls AS (SELECT table_name, sum(null_values)::BIGINT AS null_values
               FROM ({REQUIRED_COLUMNS_SQL}) GROUP BY table_name),
sizes AS (
  SELECT 'captaciones_depositos' AS src, count(*) AS n FROM ({STAR_FACT_SQL})
  UNION ALL SELECT 'bancos', count(*) FROM ({STAR_BANKS_SQL})
  UNION ALL SELECT 'periodo', count(*) FROM ({STAR_PERIODS_SQL})),
tables AS (SELECT DISTINCT table_name, source_folder FROM target_columns),
ok AS (SELECT bool_and(null_values = 0) AS published FROM nulls)
SELECT t.table_name, n.null_values, ok.published,
       CASE WHEN ok.published THEN s.n END::BIGINT AS loaded_rows
FROM tables t JOIN nulls n USING (table_name) JOIN sizes s ON s.src = t.source_folder, ok
"""
