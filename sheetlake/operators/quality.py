"""Data-quality reports over landed lines, the star and the delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.functions import labels as L
from sheetlake.functions import measures as M
from sheetlake.operators.pairs import dominated_pair_counts
from sheetlake.operators.parts import distinct_rows, in_small_parts
from sheetlake.sources.tables import LINE_COLUMNS


def sentinel_profile(lines: DataFrame) -> DataFrame:
    """Rows holding the missing-value marker, per file and measure column (non-zero only).

    Counting per file first lets the partial aggregate collapse a hot file map-side.
    """
    counts = lines.groupBy("file_id").agg(*[
        F.count_if(M.contains_marker(c)).alias(c) for c in M.MEASURE_COLUMNS])
    return (counts.unpivot("file_id", list(M.MEASURE_COLUMNS), "column_name", "sentinel_values")
            .where(F.col("sentinel_values") > 0))


def flag_unreadable(lines: DataFrame) -> DataFrame:
    """Add ``bad_column``, the first measure in report order whose text cannot become its decimal.

    It is NULL when every measure is readable or absent.
    """
    converters = {"cartera": M.balance, "participacion": M.share, "ranking": M.rank}
    checks = [F.when(F.col(c).isNotNull() & conv(c).isNull(), F.lit(c))
              for c, conv in converters.items()]
    return lines.withColumn("bad_column", F.coalesce(*checks))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Lines identical in every column that occur twice or more, with their copy count."""
    return (in_small_parts(lines, *LINE_COLUMNS).groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def name_variants(lines: DataFrame) -> DataFrame:
    """Raw names that share a spelling-insensitive key with another raw name.

    Names are counted first, so the Python key function runs once per distinct name.
    """
    names = (lines.where(F.col("banco").isNotNull())
             .groupBy(F.col("banco").alias("variant")).agg(F.count(F.lit(1)).alias("rows")))
    keyed = names.withColumn("name_key", L.name_key(F.col("variant")))
    shared = Window.partitionBy("name_key")
    return (keyed.withColumn("_variants", F.count(F.lit(1)).over(shared))
            .where(F.col("_variants") >= 2)
            .select("variant", "name_key", "rows"))


def period_label_profile(lines: DataFrame) -> DataFrame:
    """Each distinct period label: frequency, whether it is a date serial, and its month."""
    counts = (lines.where(F.col("periodo").isNotNull())
              .groupBy("periodo").agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("periodo", "rows", L.is_serial(F.col("periodo")).alias("is_serial"),
                         L.label_month(F.col("periodo")).alias("month"))


def restated_figures(fact: DataFrame) -> DataFrame:
    """Institution, period and product keys carrying two or more distinct balances."""
    return (fact.where(F.col("monto").isNotNull())
            .groupBy("banco", "periodo", "tipoproducto")
            .agg(F.count_distinct("monto").alias("figures"),
                 F.min("monto").alias("min_monto"), F.max("monto").alias("max_monto"))
            .where(F.col("figures") >= 2))


def bank_category_conflicts(banks: DataFrame) -> DataFrame:
    """Names listed under two or more categories in the bank dimension."""
    return (banks.groupBy("banco").agg(F.count(F.lit(1)).alias("categories"))
            .where(F.col("categories") >= 2))


def share_total_check(typed: DataFrame, tolerance: str = "0.05") -> DataFrame:
    """Per report and period, the sum of reported shares and whether it is off 100."""
    rows = distinct_rows(typed)
    totals = rows.groupBy("file_id", "periodo").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("participacion").cast("decimal(20,4)").alias("share_total"))
    off = F.col("share_total").isNull() | (
        F.abs(F.col("share_total") - F.lit(100)) > F.lit(tolerance).cast("decimal(10,4)"))
    return totals.withColumn("off", off)


def rank_order_check(typed: DataFrame) -> DataFrame:
    """Per report, period and category, pairs whose ranks contradict their balances.

    A pair is inverted when one row has a strictly larger balance and a strictly larger
    (worse) rank. Counted without pairing rows (see ``dominated_pair_counts``).
    """
    rows = distinct_rows(typed).where(F.col("monto").isNotNull() & (F.col("ranking") > 0))
    return (dominated_pair_counts(rows, ["file_id", "periodo", "tipo_entidad"], "monto", "ranking")
            .withColumnRenamed("pairs", "inverted_pairs"))


def file_coverage(notice_ids: DataFrame, content_ids: DataFrame) -> DataFrame:
    """File ids that have a notice but no content, or content but no notice."""
    notices = notice_ids.select("file_id").distinct().withColumn("has_notice", F.lit(True))
    content = content_ids.select("file_id").distinct().withColumn("has_content", F.lit(True))
    joined = notices.join(content, "file_id", "full_outer")
    return (joined.select("file_id",
                          F.coalesce("has_notice", F.lit(False)).alias("has_notice"),
                          F.coalesce("has_content", F.lit(False)).alias("has_content"))
            .where(F.col("has_notice") != F.col("has_content")))


# Reference SQL (DuckDB, views named as the delivered tables).
SENTINEL_PROFILE_SQL = """
SELECT file_id, column_name, sentinel_values FROM (
  SELECT file_id,
         count(*) FILTER (WHERE contains(cartera, '- - -')) AS cartera,
         count(*) FILTER (WHERE contains(participacion, '- - -')) AS participacion,
         count(*) FILTER (WHERE contains(ranking, '- - -')) AS ranking
  FROM ranking_lines GROUP BY file_id)
UNPIVOT (sentinel_values FOR column_name IN (cartera, participacion, ranking))
WHERE sentinel_values > 0
"""

MEASURE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT *, CASE
    WHEN cartera IS NOT NULL AND {M.decimal_sql('cartera', 10, 2)} IS NULL THEN 'cartera'
    WHEN participacion IS NOT NULL AND {M.decimal_sql('participacion', 10, 4)} IS NULL
      THEN 'participacion'
    WHEN ranking IS NOT NULL AND {M.decimal_sql('ranking', 10, 2)} IS NULL THEN 'ranking'
  END AS bad_column
  FROM (SELECT file_id, banco, cartera, participacion, ranking, periodo, tipo_entidad, product
        FROM ranking_lines))
WHERE bad_column IS NOT NULL
"""

DUPLICATE_LINES_SQL = """
SELECT file_id, banco, cartera, participacion, ranking, periodo, tipo_entidad, product,
       count(*) AS copies
FROM ranking_lines GROUP BY ALL HAVING count(*) >= 2
"""

PERIOD_LABEL_PROFILE_SQL = """
WITH c AS (SELECT periodo, count(*) AS n FROM ranking_lines WHERE periodo IS NOT NULL GROUP BY 1),
m AS (
  SELECT *, regexp_matches(periodo, '^[0-9]+(\\.[0-9]+)?$') AS is_serial,
         regexp_extract(lower(trim(periodo)), '^([a-záéíóúñ]+)[- ]([0-9]{4})$', 1) AS word,
         regexp_extract(lower(trim(periodo)), '^([a-záéíóúñ]+)[- ]([0-9]{4})$', 2) AS yr
  FROM c)
SELECT periodo, n AS rows, is_serial,
  CASE WHEN is_serial THEN date_trunc('month', DATE '1899-12-30'
                        + CAST(floor(CAST(periodo AS DOUBLE)) AS INTEGER))::DATE
       WHEN yr <> '' THEN make_date(CAST(yr AS INTEGER), CASE word
         WHEN 'ene' THEN 1 WHEN 'enero' THEN 1 WHEN 'feb' THEN 2 WHEN 'febrero' THEN 2
         WHEN 'mar' THEN 3 WHEN 'marzo' THEN 3 WHEN 'abr' THEN 4 WHEN 'abril' THEN 4
         WHEN 'may' THEN 5 WHEN 'mayo' THEN 5 WHEN 'jun' THEN 6 WHEN 'junio' THEN 6
         WHEN 'jul' THEN 7 WHEN 'julio' THEN 7 WHEN 'ago' THEN 8 WHEN 'agosto' THEN 8
         WHEN 'set' THEN 9 WHEN 'setiembre' THEN 9 WHEN 'oct' THEN 10 WHEN 'octubre' THEN 10
         WHEN 'nov' THEN 11 WHEN 'noviembre' THEN 11 WHEN 'dic' THEN 12 WHEN 'diciembre' THEN 12
         END, 1) END AS month
FROM m
"""

RESTATED_FIGURES_SQL = f"""
SELECT banco, periodo, tipoproducto, count(DISTINCT monto) AS figures,
       min(monto) AS min_monto, max(monto) AS max_monto
FROM (SELECT DISTINCT banco, {M.decimal_sql('cartera', 10, 2)} AS monto, periodo,
             product AS tipoproducto FROM ranking_lines)
WHERE monto IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT monto) >= 2
"""

BANK_CATEGORY_CONFLICTS_SQL = """
SELECT banco, count(*) AS categories FROM (SELECT DISTINCT banco, tipo_entidad FROM ranking_lines)
GROUP BY banco HAVING count(*) >= 2
"""

SHARE_TOTAL_CHECK_SQL = f"""
SELECT file_id, periodo, count(*) AS rows, sum(participacion)::DECIMAL(20,4) AS share_total,
       sum(participacion) IS NULL OR abs(sum(participacion) - 100) > 0.05 AS off
FROM ({M.TYPED_LINES_SQL}) GROUP BY file_id, periodo
"""

RANK_ORDER_CHECK_SQL = f"""
WITH t AS (SELECT * FROM ({M.TYPED_LINES_SQL}) WHERE monto IS NOT NULL AND ranking > 0)
SELECT a.file_id, a.periodo, a.tipo_entidad, count(*) AS inverted_pairs
FROM t a JOIN t b ON a.file_id = b.file_id AND a.periodo IS NOT DISTINCT FROM b.periodo
  AND a.tipo_entidad IS NOT DISTINCT FROM b.tipo_entidad
  AND a.monto > b.monto AND a.ranking > b.ranking
GROUP BY ALL
"""

FILE_COVERAGE_SQL = """
WITH n AS (SELECT DISTINCT file_id FROM report_files),
c AS (SELECT file_id FROM ranking_lines UNION SELECT file_id FROM sheet_rows
      UNION SELECT file_id FROM delimited_texts)
SELECT coalesce(n.file_id, c.file_id) AS file_id, n.file_id IS NOT NULL AS has_notice,
       c.file_id IS NOT NULL AS has_content
FROM n FULL OUTER JOIN c ON n.file_id = c.file_id
WHERE n.file_id IS NULL OR c.file_id IS NULL
"""
