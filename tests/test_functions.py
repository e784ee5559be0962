"""Tests for parsing, the curtailment formula, exact sums and calendar arithmetic."""

import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spillwatt.functions import energy, labels, numeric, parsing, periods
from spillwatt.sources.frames import create_small_dataframe
from tests.support import create_input_df, sample


def apply(spark, column, values, data_type="string") -> list:
    df = create_small_dataframe(
        spark, [{"x": value} for value in values], f"x {data_type}"
    )
    return [row[0] for row in df.select(column).collect()]


def test_curtailed_mwh_falls_back_to_reference_clamps_at_zero_and_requires_reason(
    spark,
):
    cases = [
        (sample("A", None, "10", "30", "", "ENE"), 10.0),
        (sample("A", None, "10", "30", "50", "CNF"), 20.0),
        (sample("A", None, "40", "30", "", "ENE"), 0.0),
        (sample("A", None, "10", "30", "", ""), 0.0),
        (sample("A", None, "10", "30", "", None), 0.0),
        (sample("A", None, "10", "30", "0", "ENE"), 0.0),
        (sample("A", None, "n/a", "20", "1,5", " "), 10.0),
        (sample("A", None, "-4", None, None, "ENE"), 2.0),
    ]
    df = create_input_df(spark, "curtailment_wind", [row for row, _ in cases])
    assert [row[0] for row in df.select(energy.curtailed_mwh(0.5)).collect()] == [
        mwh for _, mwh in cases
    ]


def test_curtailed_mwh_accepts_custom_columns_and_sample_interval(spark):
    df = spark.sql("SELECT '20' AS made, '60' AS could, '' AS settled, 'x' AS why")
    curtailed_col = energy.curtailed_mwh(
        0.25, energy.MeasureColumns("made", "could", "settled", "why")
    )
    assert df.select(
        curtailed_col, energy.curtailment_rate(curtailed_col, F.lit(5.0))
    ).first() == (10.0, 2 / 3)


def test_parses_valid_numbers_and_returns_null_for_invalid(spark):
    valid = {" 1.5\t": 1.5, "-.5": -0.5, "+2.": 2.0, "4.48E+01": 44.8, "1e30": 1e30}
    invalid = [None, "", "-", "n/a", "7,5", "1e", "NaN", "-inf", "1e999", "١٢"]
    assert apply(spark, parsing.number("x"), valid) == list(valid.values())
    assert set(apply(spark, parsing.number("x"), invalid)) == {None}


def test_timestamps_are_not_shifted_by_time_zone_or_dst(spark):
    dst_gap_time = datetime(2018, 11, 4, 0, 30)
    raw_times = ["2018-11-04 00:30:00", " 2018-11-04T00:30:00 ", "2018-11-04"]
    time_col = parsing.sample_time("x")
    assert apply(spark, time_col, raw_times) == [dst_gap_time] * 2 + [
        datetime(2018, 11, 4)
    ]
    assert set(apply(spark, periods.hour_start(time_col), raw_times)) == {
        datetime(2018, 11, 4)
    }
    assert apply(spark, periods.half_hour_slot(time_col), raw_times) == [1, 1, 0]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "text", ["", "soon", "2025", "2025-02-30", "2025-03-01 25:00:00"]
)
def test_invalid_timestamp_returns_null_or_raises_when_strict(
    spark, setting, ansi, text
):
    setting("spark.sql.ansi.enabled", ansi)
    assert apply(spark, parsing.sample_time("x"), [text]) == [None]
    with pytest.raises(PySparkException, match="unreadable x"):
        apply(spark, parsing.parse_sample_time_strict("x"), [text])


def test_normalizes_identifiers_and_names(spark):
    # The tax IDs and names are fictitious.
    assert apply(
        spark, parsing.parse_company_id("x"), [" 00.1/2-3", "n/d", "٣", None]
    ) == [
        "00123",
        *[None] * 3,
    ]
    assert apply(spark, parsing.parse_plant_code("x"), ["-", "", " ", "a"]) == [
        None,
        None,
        " ",
        "a",
    ]
    assert apply(spark, parsing.normalize_name("x"), [" AÇÚ -- II.", "?!"]) == [
        "acu ii",
        None,
    ]


def test_formats_reason_and_state_labels(spark):
    assert apply(spark, labels.reason_label("x"), ["PAR", "par"]) == [
        "Contrato de conexão",
        "par",
    ]
    assert apply(spark, labels.state_label("x", "x"), ["BA", None]) == [
        "BA (BA)",
        "? (?)",
    ]


@pytest.mark.parametrize("places", [1, 3, 4])
def test_rounding_matches_decimal_arithmetic(spark, places):
    rng = random.Random(places)
    steps = [*range(-2000, 2000), *(rng.randrange(10**12) for _ in range(4000))]
    values = [Decimal(5 * step).scaleb(-places - 1) for step in steps]
    expected = [
        float(value.quantize(Decimal(10) ** -places, ROUND_HALF_UP)) for value in values
    ]
    assert (
        apply(spark, numeric.round_half_up("x", places), map(float, values), "double")
        == expected
    )


def test_rounding_does_not_return_negative_zero(spark):
    assert (
        str(apply(spark, numeric.round_half_up("x", 3), [-0.0001], "double")) == "[0.0]"
    )


def test_exact_sum_is_independent_of_order_and_partitioning(spark):
    rng = random.Random(0)
    values = [Decimal(rng.randrange(-(10**4), 10**7)).scaleb(-4) for _ in range(20_000)]
    df = create_small_dataframe(
        spark, [{"x": float(value)} for value in values], "x double"
    )
    for partitioned_df in (df, df.repartition(5), df.coalesce(1)):
        assert partitioned_df.agg(numeric.exact_sum("x")).first()[0] == float(
            sum(values)
        )
