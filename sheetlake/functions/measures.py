"""Measure text handling: the missing-value marker and exact decimal conversion.

Reports print a missing figure as the marker ``- - -``. Cleaning replaces every
non-overlapping occurrence of that exact substring, scanning left to right, so
``'- - - - - -'`` becomes ``'0 0'`` and ``'1- - -'`` becomes ``'10'``, while ``'---'``
is left alone. Conversion then reads the text as a decimal number (surrounding white
space ignored, exponent allowed), rounds half away from zero to the column's scale,
and gives NULL for text that is not a number or that overflows the precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The placeholder the reports print for a missing figure, and what cleaning puts in its place.
MISSING_MARKER = "- - -"
MISSING_REPLACEMENT = "0"

# The three measure columns of a report line, in report order.
MEASURE_COLUMNS = ("cartera", "participacion", "ranking")

# Published decimal types: balance (monto), market share in percent, and rank.
BALANCE_TYPE = DecimalType(10, 2)
SHARE_TYPE = DecimalType(10, 4)
RANK_TYPE = DecimalType(10, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def replace_marker(c: Column | str, marker: str = MISSING_MARKER,
                   replacement: str = MISSING_REPLACEMENT) -> Column:
    """Replace every occurrence of ``marker`` by ``replacement``; NULL stays NULL."""
    return F.replace(_col(c), F.lit(marker), F.lit(replacement))


def contains_marker(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """True when the text holds the marker at least once (NULL for NULL text)."""
    return F.contains(_col(c), F.lit(marker))


def to_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """Cleaned measure text as ``decimal(precision, scale)``, or NULL when it cannot be one.

    ``try_cast`` trims surrounding white space, accepts exponents, rounds half away from
    zero and yields NULL on bad text or overflow, whatever the session's ANSI setting.
    """
    return replace_marker(c).try_cast(DecimalType(precision, scale))


def balance(c: Column | str = "cartera") -> Column:
    return to_decimal(c, 10, 2)


def share(c: Column | str = "participacion") -> Column:
    return to_decimal(c, 10, 4)


def rank(c: Column | str = "ranking") -> Column:
    return to_decimal(c, 10, 2)


def clean_measures(df, columns=MEASURE_COLUMNS):
    """Replace the missing-value marker in the measure columns, keeping them as text."""
    return df.withColumns({c: replace_marker(c) for c in columns})


def empty_to_null(c: Column | str) -> Column:
    """An empty cell ('') becomes NULL; any other text is kept exactly."""
    return F.nullif(_col(c), F.lit(""))


def decimal_sql(column: str, precision: int, scale: int) -> str:
    """The same conversion as :func:`to_decimal`, written as DuckDB SQL for reference queries."""
    return (f"TRY_CAST(replace({column}, '{MISSING_MARKER}', '{MISSING_REPLACEMENT}') "
            f"AS DECIMAL({precision},{scale}))")


# Distinct typed lines in DuckDB SQL: the input of the per-report analyses.
TYPED_LINES_SQL = f"""
SELECT DISTINCT file_id, product, banco, {decimal_sql('cartera', 10, 2)} AS monto,
       {decimal_sql('participacion', 10, 4)} AS participacion,
       {decimal_sql('ranking', 10, 2)} AS ranking, periodo, tipo_entidad
FROM ranking_lines
"""
