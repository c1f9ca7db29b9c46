"""The delivery log: one notice per arrival of a file in the raw zone.

A file may be noticed several times (redeliveries, exact repeats). Its *first arrival* is
the earliest ``arrived_at`` among its notices. Day and lag arithmetic is done on epoch
microseconds, so results are in UTC whatever the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Report months covered by the delivery log, first and last.
COVERED_FIRST_MONTH = date(2019, 1, 1)
COVERED_LAST_MONTH = date(2024, 12, 1)


def first_arrivals(report_files: DataFrame) -> DataFrame:
    """One row per file: its first arrival and the attributes its notices agree on."""
    return report_files.groupBy("file_id").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("product").alias("product"),
        F.max("format").alias("format"),
        F.max("path").alias("path"),
        F.max("market").alias("market"),
        F.max("report_month").alias("report_month"))


def utc_day(ts: F.Column) -> F.Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_end_micros(report_month: F.Column) -> F.Column:
    """00:00 UTC of the first day after the report month, in epoch microseconds."""
    return F.unix_date(F.add_months(report_month, 1)).cast("long") * F.lit(MICROS_PER_DAY)


def lag_days(first_arrival: F.Column, report_month: F.Column) -> F.Column:
    """Days, as a double, from the end of the report month to the first arrival."""
    return ((F.unix_micros(first_arrival) - month_end_micros(report_month)).cast("double")
            / F.lit(float(MICROS_PER_DAY)))


def redelivered_files(report_files: DataFrame) -> DataFrame:
    """Files noticed more than once, with distinct arrivals and the first and last one."""
    return (report_files.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_distinct("arrived_at").alias("arrivals"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"))
        .where(F.col("notices") >= 2))


def late_files(report_files: DataFrame, max_days: int = 45) -> DataFrame:
    """Files whose first arrival came more than ``max_days`` whole days after month end."""
    firsts = first_arrivals(report_files)
    whole = F.floor(lag_days(F.col("first_arrival"), F.col("report_month"))).cast("int")
    return (firsts.select("file_id", "path", "report_month", "first_arrival",
                          whole.alias("lag_days"))
            .where(F.col("lag_days") > max_days))


def missing_reports(report_files: DataFrame, first_month: date = COVERED_FIRST_MONTH,
                    last_month: date = COVERED_LAST_MONTH) -> DataFrame:
    """Months of the covered span without any notice, per market and product seen.

    Each (market, product) expands its own month calendar with a generator -- no cross
    join -- and an anti-join removes the delivered months.
    """
    noticed = report_files.where(F.col("market").isNotNull())
    pairs = noticed.select("market", "product").distinct()
    months = F.sequence(F.lit(first_month), F.lit(last_month), F.expr("INTERVAL 1 MONTH"))
    calendar = pairs.select("market", "product", F.explode(months).alias("report_month"))
    delivered = noticed.select("market", "product", "report_month").distinct()
    return calendar.join(delivered, ["market", "product", "report_month"], "left_anti")


def delivery_lag_quantiles(report_files: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile delivery lag per product and format."""
    firsts = first_arrivals(report_files)
    q = F.percentile_approx(lag_days(F.col("first_arrival"), F.col("report_month")),
                            [0.5, 0.95], accuracy)
    return (firsts.groupBy("product", "format").agg(q.alias("_q"))
            .select("product", "format", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p95")))


def arrival_counts(firsts: DataFrame) -> DataFrame:
    """Files per product and UTC day of first arrival."""
    return (firsts.groupBy("product", utc_day(F.col("first_arrival")).alias("day"))
            .agg(F.count(F.lit(1)).alias("files")))


# Reference SQL (DuckDB, views named as the delivered tables; instants compared in UTC).
_FIRSTS_SQL = """
SELECT file_id, min(arrived_at) AS first_arrival, max(product) AS product,
       max(format) AS format, max(path) AS path, max(report_month) AS report_month
FROM report_files GROUP BY file_id
"""

_LAG_DAYS_SQL = ("(epoch_us(first_arrival) - epoch_us((report_month + INTERVAL 1 MONTH)::DATE::TIMESTAMP))"
                 "::DOUBLE / 86400000000")

REDELIVERED_FILES_SQL = """
SELECT file_id, count(*) AS notices, count(DISTINCT arrived_at) AS arrivals,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival
FROM report_files GROUP BY file_id HAVING count(*) >= 2
"""

LATE_FILES_SQL = f"""
SELECT file_id, path, report_month, first_arrival, floor({_LAG_DAYS_SQL})::INTEGER AS lag_days
FROM ({_FIRSTS_SQL}) WHERE floor({_LAG_DAYS_SQL}) > 45
"""

MISSING_REPORTS_SQL = """
WITH pairs AS (SELECT DISTINCT market, product FROM report_files WHERE market IS NOT NULL),
months AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-12-01', INTERVAL 1 MONTH))::DATE
           AS report_month)
SELECT p.market, p.product, m.report_month FROM pairs p, months m
WHERE NOT EXISTS (SELECT 1 FROM report_files r WHERE r.market = p.market
                  AND r.product = p.product AND r.report_month = m.report_month)
"""

STREAM_ARRIVAL_COUNTS_SQL = f"""
SELECT product, (first_arrival AT TIME ZONE 'UTC')::DATE AS day, count(*) AS files
FROM ({_FIRSTS_SQL}) GROUP BY ALL
"""
