"""Analysis over typed report lines and the published fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetlake.operators.parts import distinct_rows
from sheetlake.operators.running import null_safe_join, total_before

PRODUCT_LOANS = "colocaciones"
PRODUCT_DEPOSITS = "depositos"


def recomputed_shares(typed: DataFrame) -> DataFrame:
    """Each institution's share recomputed from balances of its report and period.

    Totals are aggregated first (partial aggregation absorbs hot reports) and joined back,
    instead of a window that would put a whole report in one task. The share is computed
    in exact integer arithmetic -- 10^6 * cents / total cents, rounded half away from
    zero -- so no intermediate decimal rounding can shift the fourth place.
    """
    rows = distinct_rows(typed)
    totals = (rows.groupBy("file_id", "periodo")
              .agg(F.sum("monto").alias("_total")))
    wanted = rows.where(F.col("banco").isNotNull() & F.col("monto").isNotNull())
    joined = null_safe_join(wanted, totals, ["file_id", "periodo"])
    return joined.select("file_id", "banco", "periodo", "tipo_entidad", "monto",
                         F.col("participacion").alias("reported"),
                         exact_share("monto", "_total").alias("computed"))


def exact_share(amount: str, total: str) -> F.Column:
    """100 * amount / total as decimal(10,4), rounded half away from zero; NULL for a 0 total.

    Computed in integer arithmetic on cents -- 10^6 * |cents| / |total cents|, rounded --
    so no intermediate decimal rounding can shift the fourth place. The division is
    exact: the remainder is subtracted first, so the quotient is a whole number.
    """
    num = (F.abs((F.col(amount) * 100).cast("decimal(38,0)"))
           * F.lit(1_000_000).cast("decimal(38,0)"))
    den = F.abs((F.col(total) * 100).cast("decimal(38,0)"))
    n, d = 2 * num + den, 2 * den
    rounded = ((n - n % d) / d).cast("decimal(20,0)")
    signed = F.when((F.col(amount) < 0) != (F.col(total) < 0), -rounded).otherwise(rounded)
    return F.when(F.col(total) != 0, (signed / F.lit(10000)).try_cast("decimal(10,4)"))


def recomputed_ranks(typed: DataFrame) -> DataFrame:
    """Ranks recomputed from balances within report, period and category.

    computed = 1 + rows with a strictly larger balance, for positive balances; ties share
    a rank; NULL for NULL or non-positive balances. Rows are ranked among the balances of their
    own size, up to twice the smallest, and the number of rows of larger sizes is added, so a
    large group is spread over many tasks. Lines move twice, and only counts are joined to them.
    """
    group = ["file_id", "periodo", "tipo_entidad"]
    size = F.when(F.col("monto") > 0, F.floor(F.log2(F.col("monto").cast("double"))))
    # unranked rows need no company: their name spreads them. A struct matches NULLs in group keys.
    sized = (distinct_rows(typed).withColumn("_size", size)
             .withColumn("_part", F.struct(*group, "_size", F.when(F.col("_size").isNull(), F.hash("banco")).alias("_spread")))
             .select("_part", "banco", "monto", "ranking"))
    larger_sizes = (Window.partitionBy(*(f"_part.{c}" for c in group)).orderBy(F.desc("_part._size"))
                    .rowsBetween(Window.unboundedPreceding, -1))
    sizes = (sized.groupBy("_part").agg(F.count_if(F.col("monto") > 0).alias("_n"))
             .select("_part", F.coalesce(F.sum("_n").over(larger_sizes), F.lit(0)).alias("_larger")))
    place = F.rank().over(Window.partitionBy("_part").orderBy(F.desc("monto")))
    return (sized.withColumn("_place", place).join(sizes, "_part").where(F.col("banco").isNotNull())
            .select("_part.file_id", "banco", "_part.periodo", "_part.tipo_entidad", "monto", F.col("ranking").alias("reported"),
                    F.when(F.col("monto") > 0, F.col("_place") + F.col("_larger")).cast("int").alias("computed")))


def top_institutions(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k largest institutions per product and period, ties at the cut included.

    Restated figures collapse to an institution's largest balance first, so each window
    partition holds at most one row per institution.
    """
    best = (fact.where(F.col("banco").isNotNull() & F.col("periodo").isNotNull()
                       & F.col("monto").isNotNull())
            .groupBy("tipoproducto", "periodo", "banco").agg(F.max("monto").alias("monto")))
    w = Window.partitionBy("tipoproducto", "periodo").orderBy(F.col("monto").desc())
    return (best.withColumn("place", F.rank().over(w).cast("int"))
            .where(F.col("place") <= k))


def category_totals(typed: DataFrame) -> DataFrame:
    """Institution count and total balance per report, period and category."""
    rows = distinct_rows(typed)
    return rows.groupBy("file_id", "periodo", "tipo_entidad").agg(
        F.count_distinct("banco").alias("institutions"),
        F.sum("monto").cast("decimal(20,2)").alias("total_monto"))


def market_concentration(typed: DataFrame) -> DataFrame:
    """Sum of squared reported shares per report and period (0 to 10000 points)."""
    pairs = (typed.where(F.col("banco").isNotNull() & F.col("participacion").isNotNull())
             .select("file_id", "periodo", "banco", "participacion").distinct())
    return pairs.groupBy("file_id", "periodo").agg(
        F.count(F.lit(1)).alias("institutions"),
        F.sum(F.col("participacion") * F.col("participacion")).cast("double").alias("hhi"))


def loan_deposit_ratio(fact: DataFrame) -> DataFrame:
    """Loans over deposits per institution and period, matched by exact name.

    Both products are read in one conditional aggregation, so the match costs one shuffle
    and no join.
    """
    keyed = fact.where(F.col("banco").isNotNull() & F.col("periodo").isNotNull())
    agg = keyed.groupBy("banco", "periodo").agg(
        F.max(F.when(F.col("tipoproducto") == PRODUCT_LOANS, F.col("monto"))).alias("loans"),
        F.max(F.when(F.col("tipoproducto") == PRODUCT_DEPOSITS, F.col("monto"))).alias("deposits"))
    return (agg.where(F.col("loans").isNotNull() & (F.col("deposits") > 0))
            .withColumn("ratio", F.col("loans").cast("double") / F.col("deposits").cast("double")))


def single_product_institutions(fact: DataFrame) -> DataFrame:
    """Names found under only one product: an anti-join expressed as one aggregation."""
    return (fact.where(F.col("banco").isNotNull())
            .groupBy("banco")
            .agg(F.min("tipoproducto").alias("tipoproducto"),
                 F.max("tipoproducto").alias("_other"))
            .where(F.col("tipoproducto") == F.col("_other"))
            .drop("_other"))


def approx_distinct_institutions(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct names per product and period."""
    return fact.groupBy("tipoproducto", "periodo").agg(
        F.approx_count_distinct("banco", rsd).cast("double").alias("institutions"))


def approx_balance_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile balance per product and period."""
    q = F.percentile_approx("monto", [0.5, 0.9], accuracy)
    return (fact.where(F.col("monto").isNotNull())
            .groupBy("tipoproducto", "periodo").agg(q.alias("_q"))
            .select("tipoproducto", "periodo",
                    F.col("_q")[0].cast("decimal(10,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(10,2)").alias("p90")))


# Reference SQL (DuckDB, views named as the delivered tables).
_FACT_SQL = """
SELECT DISTINCT banco,
       TRY_CAST(replace(cartera, '- - -', '0') AS DECIMAL(10,2)) AS monto,
       TRY_CAST(replace(participacion, '- - -', '0') AS DECIMAL(10,4)) AS participacion,
       TRY_CAST(replace(ranking, '- - -', '0') AS DECIMAL(10,2)) AS ranking,
       periodo, product AS tipoproducto
FROM ranking_lines
"""

_TYPED_SQL = """
SELECT DISTINCT file_id, product, banco,
       TRY_CAST(replace(cartera, '- - -', '0') AS DECIMAL(10,2)) AS monto,
       TRY_CAST(replace(participacion, '- - -', '0') AS DECIMAL(10,4)) AS participacion,
       TRY_CAST(replace(ranking, '- - -', '0') AS DECIMAL(10,2)) AS ranking, periodo, tipo_entidad
FROM ranking_lines
"""

RECOMPUTED_SHARES_SQL = f"""
WITH t AS ({_TYPED_SQL}),
tot AS (SELECT file_id, periodo, sum(monto) AS total FROM t GROUP BY ALL)
SELECT t.file_id, banco, t.periodo, tipo_entidad, monto, participacion AS reported,
       CASE WHEN total <> 0 THEN
         (sign(monto) * sign(total)
          * ((2 * abs(monto * 100)::HUGEINT * 1000000 + abs(total * 100)::HUGEINT)
             // (2 * abs(total * 100)::HUGEINT)))::DECIMAL(20,0) / 10000
       END::DECIMAL(10,4) AS computed
FROM t JOIN tot ON t.file_id = tot.file_id AND t.periodo IS NOT DISTINCT FROM tot.periodo
WHERE banco IS NOT NULL AND monto IS NOT NULL
"""

RECOMPUTED_RANKS_SQL = f"""
WITH t AS ({_TYPED_SQL})
SELECT a.file_id, a.banco, a.periodo, a.tipo_entidad, a.monto, a.ranking AS reported,
       CASE WHEN a.monto > 0 THEN (1 + (SELECT count(*) FROM t b
         WHERE b.file_id = a.file_id AND b.periodo IS NOT DISTINCT FROM a.periodo
           AND b.tipo_entidad IS NOT DISTINCT FROM a.tipo_entidad AND b.monto > a.monto))::INTEGER
       END AS computed
FROM t a WHERE a.banco IS NOT NULL
"""

TOP_INSTITUTIONS_SQL = f"""
WITH best AS (SELECT tipoproducto, periodo, banco, max(monto) AS monto FROM ({_FACT_SQL})
              WHERE banco IS NOT NULL AND periodo IS NOT NULL AND monto IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT *, (rank() OVER (PARTITION BY tipoproducto, periodo
                                       ORDER BY monto DESC))::INTEGER AS place FROM best)
WHERE place <= 10
"""

CATEGORY_TOTALS_SQL = f"""
SELECT file_id, periodo, tipo_entidad, count(DISTINCT banco) AS institutions,
       sum(monto)::DECIMAL(20,2) AS total_monto
FROM ({_TYPED_SQL}) GROUP BY ALL
"""

MARKET_CONCENTRATION_SQL = f"""
SELECT file_id, periodo, count(*) AS institutions,
       sum(participacion * participacion)::DOUBLE AS hhi
FROM (SELECT DISTINCT file_id, periodo, banco, participacion FROM ({_TYPED_SQL})
      WHERE banco IS NOT NULL AND participacion IS NOT NULL)
GROUP BY ALL
"""

LOAN_DEPOSIT_RATIO_SQL = f"""
SELECT banco, periodo, loans, deposits, loans::DOUBLE / deposits::DOUBLE AS ratio FROM (
  SELECT banco, periodo,
         max(monto) FILTER (WHERE tipoproducto = 'colocaciones') AS loans,
         max(monto) FILTER (WHERE tipoproducto = 'depositos') AS deposits
  FROM ({_FACT_SQL}) WHERE banco IS NOT NULL AND periodo IS NOT NULL GROUP BY ALL)
WHERE loans IS NOT NULL AND deposits > 0
"""

SINGLE_PRODUCT_INSTITUTIONS_SQL = f"""
SELECT banco, min(tipoproducto) AS tipoproducto FROM ({_FACT_SQL})
WHERE banco IS NOT NULL GROUP BY banco HAVING count(DISTINCT tipoproducto) = 1
"""


def rank_history(monthly: DataFrame) -> DataFrame:
    """Place, share and month-on-month change of each institution's monthly balance.

    Input: one balance per (market, banco, tipoproducto, month). Within a (market,
    tipoproducto, month) -- NULL market a group -- place = 1 + institutions with a strictly
    larger balance and share = 100 * balance / total, exact to four places. prev_monto is
    the institution's balance in its closest earlier month, and change the difference.
    Places and totals are computed on distinct balances and per-group sums and joined
    back, so no task holds a whole month of a large market; the lag runs over one
    institution's own months.
    """
    group = ["market", "tipoproducto", "month"]
    rows = monthly.where(F.col("monto").isNotNull())
    counts = rows.groupBy(*group, "monto").agg(F.count(F.lit(1)).alias("_n"))
    places = total_before(counts, group, "monto", "_n", "_larger", descending=True).select(
        *group, "monto", (F.col("_larger") + 1).cast("int").alias("place"))
    totals = rows.groupBy(*group).agg(F.sum("monto").alias("_total"))
    keyed = null_safe_join(null_safe_join(rows, places, group + ["monto"]), totals, group)
    series = Window.partitionBy("market", "banco", "tipoproducto").orderBy("month")
    prev = F.lag("monto").over(series)
    return keyed.select(
        "market", "banco", "tipoproducto", "month", "monto", "place",
        exact_share("monto", "_total").alias("share"),
        prev.alias("prev_monto"), (F.col("monto") - prev).alias("change"))
