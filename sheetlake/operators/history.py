"""The fact over time: latest figures, incremental refresh and as-of rebuilds.

Every rule here is decided by a file's first arrival, so it is deterministic whatever
order files are processed in: a later-arriving file replaces an earlier one's figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetlake.functions import measures as M
from sheetlake.operators.parts import in_small_parts
from sheetlake.operators.star import FACT_COLUMNS

LATEST_KEY = ("banco", "periodo", "tipoproducto")
LATEST_COLUMNS = FACT_COLUMNS + ("file_id",)


def noticed_fact_rows(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Typed fact rows of files that have a notice, with the file and its first arrival.

    ``firsts`` holds one row per file, so the join never multiplies lines.
    """
    rows = lines.select(
        "file_id", "banco",
        M.balance("cartera").alias("monto"),
        M.share("participacion").alias("participacion"),
        M.rank("ranking").alias("ranking"),
        "periodo", F.col("product").alias("tipoproducto"))
    return rows.join(firsts.select("file_id", "first_arrival"), "file_id")


def latest_figures(candidates: DataFrame) -> DataFrame:
    """One row per (banco, periodo, tipoproducto): the figure of the latest-arriving file.

    Ties go to the larger file_id, then the largest monto, participacion and ranking with
    NULLs last. Expressed as ``max`` over an ordering struct -- NULL fields order lowest --
    so it is an aggregate with a map-side partial step: a hot key never lands whole in
    one task, unlike a row_number window.
    """
    order = F.struct("first_arrival", "file_id", "monto", "participacion", "ranking")
    return (candidates.where(F.col("banco").isNotNull() & F.col("periodo").isNotNull())
            .groupBy(*LATEST_KEY).agg(F.max(order).alias("_best"))
            .select("banco", "_best.monto", "_best.participacion", "_best.ranking", "periodo",
                    "tipoproducto", "_best.file_id", "_best.first_arrival"))


def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of candidate figures into the current table.

    Changed keys are updated, new keys inserted, absent keys kept. Because the winner is
    the maximum of one total order, merging is associative and idempotent: redelivering a
    file, or merging the same batch twice, changes nothing.
    """
    cols = list(LATEST_COLUMNS) + ["first_arrival"]
    return latest_figures(current.select(*cols).unionByName(batch.select(*cols)))


def new_fact_rows(candidates: DataFrame, published: DataFrame) -> DataFrame:
    """Distinct fact rows of a batch that are not yet in the published fact (NULL-safe)."""
    rows = candidates.select(*FACT_COLUMNS).distinct()
    pub = published.select(*[F.col(c).alias(f"_p_{c}") for c in FACT_COLUMNS])
    cond = [F.col(c).eqNullSafe(F.col(f"_p_{c}")) for c in FACT_COLUMNS]
    return rows.join(pub, cond, "left_anti")


# Reference SQL (DuckDB). Instants: the incremental cut and the as-of moment, in UTC.
_FIRSTS_SQL = "SELECT file_id, min(arrived_at) AS first_arrival FROM report_files GROUP BY file_id"

_MAPPED_SQL = f"""
SELECT l.file_id, banco,
       TRY_CAST(replace(cartera, '- - -', '0') AS DECIMAL(10,2)) AS monto,
       TRY_CAST(replace(participacion, '- - -', '0') AS DECIMAL(10,4)) AS participacion,
       TRY_CAST(replace(ranking, '- - -', '0') AS DECIMAL(10,2)) AS ranking,
       periodo, product AS tipoproducto, f.first_arrival
FROM ranking_lines l JOIN ({_FIRSTS_SQL}) f ON f.file_id = l.file_id
"""

LATEST_FACT_UPSERT_SQL = f"""
SELECT banco, monto, participacion, ranking, periodo, tipoproducto, file_id FROM (
  SELECT *, row_number() OVER (PARTITION BY banco, periodo, tipoproducto
    ORDER BY first_arrival DESC, file_id DESC, monto DESC NULLS LAST,
             participacion DESC NULLS LAST, ranking DESC NULLS LAST) AS rn
  FROM ({_MAPPED_SQL}) WHERE banco IS NOT NULL AND periodo IS NOT NULL)
WHERE rn = 1
"""

FACT_AS_OF_SQL = f"""
SELECT DISTINCT banco, monto, participacion, ranking, periodo, tipoproducto
FROM ({_MAPPED_SQL}) WHERE first_arrival <= TIMESTAMPTZ '2023-06-30 23:59:59.999999+00'
"""


def monthly_balances(candidates: DataFrame, month: F.Column) -> DataFrame:
    """One balance per market, institution, product and month, the latest file winning.

    The same name can be reported in several markets, so the market of the file's notice
    is part of the key (files without a market form their own series). ``month`` maps a
    row to the month its period label denotes; rows whose label denotes no month, or
    without a name, are left out. Ties go to the larger file_id, then the largest balance
    (NULLs last). The largest ordering struct is found by sorting, so rows are dealt into
    small parts first.
    """
    key = ("market", "banco", "tipoproducto", "month")
    order = F.struct("first_arrival", "file_id", "monto")
    dated = candidates.withColumn("month", month).select(*key, "first_arrival", "file_id", "monto")
    return (in_small_parts(dated, *key)
            .where(F.col("banco").isNotNull() & F.col("month").isNotNull())
            .groupBy(*key).agg(F.max(order).alias("_best"))
            .select("market", "banco", "tipoproducto", "month", "_best.monto", "_best.file_id"))

_MAPPED_WITH_MARKET_SQL = """
SELECT l.file_id, banco,
       TRY_CAST(replace(cartera, '- - -', '0') AS DECIMAL(10,2)) AS monto,
       periodo, product AS tipoproducto, f.first_arrival, f.market
FROM ranking_lines l
JOIN (SELECT file_id, min(arrived_at) AS first_arrival, max(market) AS market
      FROM report_files GROUP BY file_id) f ON f.file_id = l.file_id
"""

INSTITUTION_MONTHLY_BALANCES_SQL = f"""
WITH m AS (
  SELECT *, CASE
    WHEN regexp_matches(periodo, '^[0-9]+(\\.[0-9]+)?$') THEN date_trunc('month', DATE '1899-12-30'
         + CAST(floor(CAST(periodo AS DOUBLE)) AS INTEGER))::DATE
    WHEN regexp_matches(lower(trim(periodo)), '^([a-z]+)[- ]([0-9]{{4}})$') THEN make_date(
      CAST(regexp_extract(lower(trim(periodo)), '^([a-z]+)[- ]([0-9]{{4}})$', 2) AS INTEGER),
      CASE regexp_extract(lower(trim(periodo)), '^([a-z]+)[- ]([0-9]{{4}})$', 1)
        WHEN 'ene' THEN 1 WHEN 'enero' THEN 1 WHEN 'feb' THEN 2 WHEN 'febrero' THEN 2
        WHEN 'mar' THEN 3 WHEN 'marzo' THEN 3 WHEN 'abr' THEN 4 WHEN 'abril' THEN 4
        WHEN 'may' THEN 5 WHEN 'mayo' THEN 5 WHEN 'jun' THEN 6 WHEN 'junio' THEN 6
        WHEN 'jul' THEN 7 WHEN 'julio' THEN 7 WHEN 'ago' THEN 8 WHEN 'agosto' THEN 8
        WHEN 'set' THEN 9 WHEN 'setiembre' THEN 9 WHEN 'oct' THEN 10 WHEN 'octubre' THEN 10
        WHEN 'nov' THEN 11 WHEN 'noviembre' THEN 11 WHEN 'dic' THEN 12 WHEN 'diciembre' THEN 12
      END, 1) END AS month
  FROM ({_MAPPED_WITH_MARKET_SQL}))
SELECT market, banco, tipoproducto, month, monto, file_id FROM (
  SELECT *, row_number() OVER (PARTITION BY market, banco, tipoproducto, month
    ORDER BY first_arrival DESC, file_id DESC, monto DESC NULLS LAST) AS rn
  FROM m WHERE banco IS NOT NULL AND month IS NOT NULL)
WHERE rn = 1
"""

INSTITUTION_RANK_HISTORY_SQL = f"""
WITH m AS (SELECT * FROM ({INSTITUTION_MONTHLY_BALANCES_SQL}) WHERE monto IS NOT NULL),
t AS (SELECT market, tipoproducto, month, sum(monto) AS total FROM m GROUP BY ALL)
SELECT m.market, m.banco, m.tipoproducto, m.month, m.monto,
       (rank() OVER (PARTITION BY m.market, m.tipoproducto, m.month ORDER BY m.monto DESC))::INTEGER
         AS place,
       CASE WHEN t.total <> 0 THEN
         (sign(m.monto) * sign(t.total)
          * ((2 * abs(m.monto * 100)::HUGEINT * 1000000 + abs(t.total * 100)::HUGEINT)
             // (2 * abs(t.total * 100)::HUGEINT)))::DECIMAL(20,0) / 10000
       END::DECIMAL(10,4) AS share,
       lag(m.monto) OVER (PARTITION BY m.market, m.banco, m.tipoproducto ORDER BY m.month)
         AS prev_monto,
       m.monto - lag(m.monto) OVER (PARTITION BY m.market, m.banco, m.tipoproducto
                                    ORDER BY m.month) AS change
FROM m JOIN t ON m.market IS NOT DISTINCT FROM t.market AND m.tipoproducto = t.tipoproducto
  AND m.month = t.month
"""
