"""The fact as one SQL statement over a named view, for teams that keep their logic as SQL text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetlake.operators import star
from sheetlake.sources import tables as T

CURATED_VIEW = "curated_lines"

TYPED_FACT_SQL = f"""
SELECT DISTINCT banco,
       try_cast(cartera AS DECIMAL(10,2)) AS monto,
       try_cast(participacion AS DECIMAL(10,4)) AS participacion,
       try_cast(ranking AS DECIMAL(10,2)) AS ranking,
       periodo, product AS tipoproducto
FROM {CURATED_VIEW}
"""


def sql_over_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published fact, written as SQL over the curated lines of all products."""
    star.curate(T.ranking_lines(spark, tables_dir)).createOrReplaceTempView(CURATED_VIEW)
    return spark.sql(TYPED_FACT_SQL)
