"""Exact decimal arithmetic for counts and monetary amounts."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

PRICE_TYPE = "decimal(12,2)"
DAILY_AMOUNT_TYPE = "decimal(14,2)"
AMOUNT_TYPE = "decimal(22,2)"
RATE_TYPE = "decimal(10,6)"

# In a pre-aggregated table, this column holds the number of source rows that each row represents.
ROW_WEIGHT_COLUMN = "folded_rows"


def strict_cast(value: str, dtype: str) -> Column:
    """Cast a SQL expression, failing the query on overflow whether or not ANSI mode is on."""
    error_expr = (
        f"raise_error(concat('too large for {dtype}: ', CAST({value} AS STRING)))"
    )
    return expr(
        f"coalesce(try_cast({value} AS {dtype}), IF(({value}) IS NULL, NULL, {error_expr}))"
    )


def ratio(numerator: str, denominator: str, dtype: str = RATE_TYPE) -> Column:
    """Divide two counts, rounding half up to six decimal places. Return 0 if the denominator is 0.

    Integer division avoids the double rounding that decimal division would introduce.
    """
    dividend, divisor = (
        f"CAST({count} AS DECIMAL(19,0))" for count in (numerator, denominator)
    )
    millionths = (
        f"coalesce(({dividend} * 2000000 + {divisor}) div nullif({divisor} * 2, 0), 0)"
    )
    return strict_cast(f"{millionths} * 0.000001BD", dtype)


def wide(column: str) -> Column:
    """Cast a count to ``decimal(38,0)`` so it can be multiplied by another count without overflow."""
    return col(column).cast("decimal(38,0)")


def exceeds_by_factor(value: Column, factor: float, baseline: Column) -> Column:
    """Return whether ``value > factor * baseline`` for ``wide`` counts, treating the factor as an exact decimal."""
    fraction = Fraction(str(factor))
    return value * lit(Decimal(fraction.denominator)) > baseline * lit(
        Decimal(fraction.numerator)
    )


def sum_amount(value: Column | str) -> Column:
    """Sum a monetary column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(value), lit(0)).cast(AMOUNT_TYPE)


def to_price(value: Column) -> Column:
    """Cast a double to a price, rounded half away from zero to cents; null for non-finite values or on overflow.

    Spark rounds from the double's shortest decimal representation, so 2.675 becomes 2.68.
    """
    return value.try_cast(PRICE_TYPE)


def total(count: Column | str, where: Column | None = None) -> Column:
    """Sum a count column, optionally filtered by ``where``. Return 0 if no rows match."""
    count = col(count) if isinstance(count, str) else count
    return coalesce(F.sum(count if where is None else when(where, count)), lit(0))


def row_weight(df: DataFrame) -> Column:
    """Return the number of source rows that each row represents: 1 unless the DataFrame is pre-aggregated."""
    return col(ROW_WEIGHT_COLUMN) if ROW_WEIGHT_COLUMN in df.columns else lit(1)


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
