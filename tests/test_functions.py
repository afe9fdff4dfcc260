"""Edge case tests for the date, ratio, price and JSON functions."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from math import inf, nan

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, parse_json

from tallyhouse.functions.instants import DateFilter, seconds_between, utc, utc_date
from tallyhouse.functions.json_values import as_instant, as_integer, as_price, json_type
from tallyhouse.functions.numbers import (
    exceeds_by_factor,
    ratio,
    strict_cast,
    to_price,
    wide,
)
from tallyhouse.operators.staging import clean
from tallyhouse.sources.inputs import create_literal_df
from tests.builders import NOON, event, make_raw_log
from tests.comparison import collect_column, collect_rows


def apply_to_values(spark, func, dtype, values):
    """Apply ``func`` to a ``value`` column built from ``values`` and return the results in input order."""
    df = create_literal_df(
        spark, list(enumerate(values)), {"position": "int", "value": dtype}
    )
    return collect_column(
        df.withColumn("result", func(F.col("value"))), "result", "position"
    )


def read_json(spark, converter, json_strings):
    return dict(
        zip(
            json_strings,
            apply_to_values(
                spark, lambda col: converter(parse_json(col)), "string", json_strings
            ),
        )
    )


def test_dates_roll_over_at_utc_midnight_including_before_epoch(spark):
    timestamps = [
        "2024-02-09 23:59:59.999999",
        "2024-02-10",
        "1969-12-31 23:59:59.999999",
        "1970-01-01",
    ]
    dates = apply_to_values(
        spark, lambda _: utc_date("value"), "timestamp", list(map(utc, timestamps))
    )
    assert dates == [
        date(2024, 2, 9),
        date(2024, 2, 10),
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_seconds_between_floors_instead_of_truncating(spark):
    end_times = [utc("2024-02-10 12:00:01.9"), utc("2024-02-10 11:59:59.9")]
    assert apply_to_values(
        spark, lambda end: seconds_between(lit(NOON), end), "timestamp", end_times
    ) == [1, -1]


def test_window_includes_last_31_days_and_future_dates(spark):
    timestamps = ("2024-01-10 23:59:59.999999", "2024-01-11", "2030-01-01")
    filtered_df = DateFilter.window(NOON).select(
        clean(make_raw_log(spark, *(event(at=ts) for ts in timestamps)))
    )
    assert collect_column(filtered_df, "event_date") == [
        date(2024, 1, 11),
        date(2030, 1, 1),
    ]


def test_date_filter_selects_only_listed_dates(spark):
    cleaned_df = clean(
        make_raw_log(
            spark, *(event(at=f"2024-02-0{day} 23:59:59.999999") for day in (1, 2, 3))
        )
    )
    dates = [date(2024, 2, 1), date(2024, 2, 3)]
    assert (
        collect_column(DateFilter.of(dates).select(cleaned_df), "event_date") == dates
    )
    assert DateFilter.of([]).select(cleaned_df).isEmpty()


def test_ratios_are_exact_quotients_rounded_half_up(spark):
    pairs_df = spark.range(700 * 100).selectExpr(
        "id % 100 AS top", "id div 100 AS bottom"
    )
    for row in collect_rows(pairs_df.withColumn("ratio", ratio("top", "bottom"))):
        quotient = Decimal(row["top"]) / row["bottom"] if row["bottom"] else Decimal(0)
        assert row["ratio"] == quotient.quantize(Decimal("0.000001"), ROUND_HALF_UP)


def test_ratios_of_large_counts_do_not_overflow(spark):
    assert apply_to_values(
        spark, lambda _: ratio("value - 1", "value"), "bigint", [2**63 - 1]
    ) == [1]


@pytest.mark.parametrize("ansi", [True, False])
def test_strict_cast_raises_on_overflow(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert apply_to_values(
        spark, lambda _: strict_cast("value", "decimal(3,1)"), "int", [99, None]
    ) == [99, None]
    with pytest.raises(Exception, match="too large"):
        apply_to_values(
            spark, lambda _: strict_cast("value", "decimal(3,1)"), "int", [100]
        )


def test_exceeds_by_factor_uses_exact_arithmetic(spark):
    # In floating point, 0.29 * 100 is just below 29.
    assert apply_to_values(
        spark,
        lambda _: exceeds_by_factor(wide("value"), 0.29, lit(100)),
        "int",
        [29, 30],
    ) == [False, True]


def test_prices_are_rounded_from_their_shortest_decimal_form(spark):
    prices = apply_to_values(
        spark,
        to_price,
        "double",
        [2.675, -1.005, 9999999999.994, 9999999999.995, nan, inf],
    )
    assert prices == [
        Decimal("2.68"),
        Decimal("-1.01"),
        Decimal("9999999999.99"),
        None,
        None,
        None,
    ]


def test_as_integer_accepts_only_64_bit_json_integers(spark):
    expected = {
        "7": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        '"7"': None,
        "7.5": None,
        "true": None,
    }
    assert read_json(spark, as_integer, expected) == expected


def test_as_price_accepts_only_in_range_json_numbers(spark):
    expected = {
        "2.675": Decimal("2.68"),
        "1e2": 100,
        "-0.005": Decimal("-0.01"),
        "1e10": None,
        '"1"': None,
    }
    assert read_json(spark, as_price, expected) == expected


def test_as_instant_accepts_only_valid_timestamps_with_time_zone(spark):
    expected = {
        '"2024-02-10T15:00:00+03:00"': NOON,
        '"20240210T1200Z"': NOON,
        '"2024-02-10T12:00:00.0000019Z"': utc("2024-02-10 12:00:00.000001"),
        '"2024-02-30T12:00:00Z"': None,
        '"2024-02-10T12:00:00"': None,
        '"now"': None,
        "1707566400": None,
    }
    assert read_json(spark, as_instant, expected) == expected


def test_json_types(spark):
    expected = {
        '"1"': "string",
        "1.5": "number",
        "false": "boolean",
        "null": "null",
        "[{}]": "array",
        "{}": "object",
    }
    assert read_json(spark, json_type, expected) == expected
