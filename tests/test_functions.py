from datetime import date

import pytest
from pyspark.sql import functions as F

from millcast.functions.fingerprint import content_hash
from millcast.functions.metrics import safe_corr, error_metrics
from millcast.functions.parsing import parse_date, parse_quantity
from millcast.functions.periods import DAILY, MONTHLY, WEEKLY
from tests.rows import make_df, collect_tuples


def compute_metrics(spark, pairs) -> dict:
    df = make_df(spark, "forecast double, actual double", pairs)
    return df.agg(*error_metrics(F.col("forecast"), F.col("actual"))).first().asDict()


def test_error_metrics_match_hand_computed_values(spark):
    metrics = compute_metrics(
        spark, [(110, 100), (190, 200), (5, 0), (None, 1e6), (1e6, None)]
    )
    assert metrics == pytest.approx(
        {"mape": 7.5, "bias": 5 / 3, "rmse": 75**0.5, "mae": 25 / 3, "r2": 0.98875}
    )


def test_undefined_metrics_are_null(spark):
    assert compute_metrics(spark, [(4, 0.1), (6, 0.1), (5, 0.1)])["r2"] is None
    assert compute_metrics(spark, [(4, 0), (6, 0)])["mape"] is None
    assert set(compute_metrics(spark, []).values()) == {None}


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(spark):
    inexact_tenth = (0.1 + 0.1 + 0.1) / 3
    df = make_df(
        spark,
        "x double, falling double, flat double",
        [(1, 6, 0.1), (2, 4, inexact_tenth), (3, 2, 0.1), (None, 9, 7)],
    )
    falling_corr, flat_corr = df.select(
        [safe_corr(df.x, df[name]) for name in ("falling", "flat")]
    ).first()
    assert falling_corr == pytest.approx(-1)
    assert flat_corr is None


def test_parse_date_accepts_only_valid_dates_in_expected_format(spark):
    valid = ["2024-02-29", "  2024-02-29 ", "2024-02-29 23:59:59"]
    # Synthetic, intentionally malformed inputs.
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "29.02.2024",
        "2024-02",
        "2024-02-29 24:00:00",
        "2024-02-29  00:00:00",
    ]
    invalid += [
        "2024-02-29T00:00:00",
        "2024-02-29\n",
        "\t2024-02-29",
        "0000-01-01",
        "２０２４-02-29",
        "",
        None,
    ]
    df = make_df(spark, "text string", [(text,) for text in valid + invalid])
    parsed = dict(df.select("text", parse_date(df.text)).collect())
    assert parsed == dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid)


def test_parse_quantity_accepts_only_plain_decimals(spark):
    valid = {"12": 12.0, " -0.50 ": -0.5, "007": 7.0}
    # Synthetic, intentionally malformed inputs.
    invalid = [
        "3,5",
        "2.0 t",
        "NaN",
        "Infinity",
        "1e3",
        "+1",
        ".5",
        "5.",
        "1d",
        "٣",
        "4\n",
        "",
        None,
    ]
    df = make_df(spark, "text string", [(text,) for text in [*valid, *invalid]])
    assert dict(
        df.select("text", parse_quantity(df.text)).collect()
    ) == valid | dict.fromkeys(invalid)


def test_weekly_calendar_features_use_year_of_week_start(spark):
    monday = WEEKLY.period_of(F.lit(date(2021, 1, 3)))
    calendar = (
        spark.range(1)
        .select(monday.alias("period"))
        .withColumns(WEEKLY.calendar_features(monday))
    )
    assert collect_tuples(calendar, "period", "year", "month", "quarter") == [
        (date(2020, 12, 28), 2020, 53, 4)
    ]


@pytest.mark.parametrize(
    ("frequency", "expected"),
    [
        (MONTHLY, [date(2024, 2, 1), date(2024, 3, 1)]),
        (WEEKLY, [date(2024, 1, 8), date(2024, 1, 15)]),
        (DAILY, [date(2024, 1, 2), date(2024, 1, 3)]),
    ],
)
def test_following_periods_and_period_difference(spark, frequency, expected):
    start = F.lit(date(2024, 1, 1))
    result = spark.range(1).select(
        frequency.following(start, 2), frequency.between(start, F.lit(expected[1]))
    )
    assert tuple(result.first()) == (expected, 2)


def test_content_hash_ignores_only_row_order(spark):
    datasets = {
        "plain": [("a", None), ("b", "c")],
        "reordered": [("b", "c"), ("a", None)],
        "null moved": [(None, "a"), ("b", "c")],
        "empty for null": [("a", ""), ("b", "c")],
        "two more copies": [("a", None), ("b", "c"), ("b", "c"), ("b", "c")],
        "other copies": [("a", None), ("a", None), ("a", None), ("b", "c")],
    }
    rows = [(name, *row) for name, dataset in datasets.items() for row in dataset]
    grouped = make_df(spark, "name string, x string, y string", rows).groupBy("name")
    hashes = dict(grouped.agg(content_hash(["x", "y"])).collect())
    assert hashes["plain"] == hashes["reordered"]
    assert len(set(hashes.values())) == len(datasets) - 1
