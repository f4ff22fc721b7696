import datetime as dt
import hashlib
import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hazemill.functions import measures, text, times
from hazemill.functions.conditions import is_in_null_safe
from tests.rows import to_epoch_seconds, make_df, to_utc_datetime


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression on column `x` and maps each input to its result."""

    def evaluate(expression, values, data_type="string"):
        df = make_df(spark, [(value,) for value in values], {"x": data_type})
        return dict(
            zip(
                values,
                df.select(expression).toArrow().column(0).to_pylist(),
                strict=True,
            )
        )

    return evaluate


def test_safe_cast_to_integer(apply):
    expected = {"3": 3, " 04 ": 4, "+5": 5, "-1": -1} | dict.fromkeys(
        ["2.0", "", "n/a", "\t2", "1\n", "9" * 20, None]
    )
    assert apply(text.safe_cast("x", "bigint"), expected) == expected


def test_safe_cast_to_double(apply):
    expected = {"10": 10.0, " -0.5": -0.5, ".5": 0.5, "1e-05": 1e-5}
    expected |= dict.fromkeys(["12,5", "NaN", "Infinity", "1d", "0x1p3", ".", "", None])
    assert apply(text.safe_cast("x", "double"), expected) == expected


def test_to_plain_decimal_only_expands_scientific_notation(apply):
    expected = {
        "-5.0E-4": "-0.0005",
        "1.25E-12": "0.00000000000125",
        "1.7E9": "1700000000.0",
    }
    expected |= {"10": "10", "10.0": "10.0"}
    assert apply(text.to_plain_decimal(F.col("x")), expected) == expected


def test_surrogate_key_distinguishes_null_from_empty_string(apply):
    keys = apply(text.surrogate_key(F.lit("Åsen"), "x", F.lit(7)), ["10.0", "", None])
    assert keys["10.0"] == hashlib.md5("Åsen-10.0-7".encode()).hexdigest()
    assert (
        keys[None]
        == hashlib.md5(f"Åsen-{text.NULL_KEY_PART}-7".encode()).hexdigest()
        != keys[""]
    )


def test_epoch_to_timestamp_covers_years_1_to_9999(apply):
    expected = {
        "0": 0,
        " 60": 60,
        "-62135596800": -62135596800,
        "253402300799": 253402300799,
    }
    expected |= dict.fromkeys(
        [
            "-62135596801",
            "253402300800",
            "1709000000000",
            "9223372036854775807",
            "1.0",
            None,
        ]
    )
    assert (
        apply(times.timestamp_to_epoch(times.epoch_to_timestamp("x")), expected)
        == expected
    )


def test_calendar_day_uses_utc_and_clamps_leap_day(apply):
    timestamps = [
        to_utc_datetime(-1),
        to_utc_datetime(to_epoch_seconds("2024-03-01T23:59:59")),
    ]
    assert list(apply(times.calendar_day("x"), timestamps, "timestamp").values()) == [
        timestamp.date() for timestamp in timestamps
    ]
    assert apply(times.calendar_day("x", days=-1, years=-1), timestamps, "timestamp")[
        timestamps[1]
    ] == dt.date(2023, 2, 28)


def test_aqi_category(apply):
    expected = {
        1: "Good",
        2: "Fair",
        3: "Moderate",
        4: "Poor",
        5: "Very Poor",
        0: "EMPTY",
        6: "EMPTY",
        None: "EMPTY",
    }
    assert apply(measures.aqi_category("x"), expected, "bigint") == expected


def test_invalid_concentrations_become_null(apply):
    expected = {0.0: 0.0, 3.5: 3.5} | dict.fromkeys([-9999.0, math.nan, math.inf, None])
    assert (
        apply(measures.valid_concentration_or_null("x"), expected, "double") == expected
    )


def test_pct_change_base_option_and_zero_denominator(apply):
    previous = F.lit(50.0)
    assert apply(measures.pct_change("x", previous), [200.0, 0.0, None], "double") == {
        200.0: 75.0,
        0.0: None,
        None: None,
    }
    assert apply(
        measures.pct_change("x", previous, base="previous"), [200.0], "double"
    ) == {200.0: 300.0}
    with pytest.raises(PySparkException, match="current value is zero"):
        apply(measures.pct_change("x", previous, on_zero="error"), [0.0], "double")
    with pytest.raises(ValueError, match="base"):
        measures.pct_change("x", previous, base="mean")


def test_is_in_null_safe_matches_null_and_ancient_dates(apply):
    ancient = dt.date(1, 1, 1)
    recent = dt.date(2024, 1, 1)
    expected = {ancient: True, recent: False, None: True}
    assert apply(is_in_null_safe("x", {ancient, None}), expected, "date") == expected
    assert apply(is_in_null_safe("x", set()), [recent], "date") == {recent: False}
