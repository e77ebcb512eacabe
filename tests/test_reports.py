import pytest

from millcast.operators.reporting import union_backtests
from millcast.reports.filters import Between, restrict
from tests.rows import table, collect_tuples, week


@pytest.fixture(scope="module")
def backtest(spark):
    columns = ("model_type", "plant_id", "sku_id", "period", "actual", "predicted")
    rows = [
        ("a", "P", "S", week(0), 10, 12),
        ("a", "P", "T", week(1), 0, 1),
        ("a", "Q", "S", week(1), 30, 27),
        ("b", "P", "S", week(0), 10, 13),
    ]
    return union_backtests(
        [
            table(
                spark,
                "predictions",
                [dict(zip(columns, row, strict=True)) for row in rows],
            )
        ]
    )


@pytest.mark.parametrize(
    ("filters", "count"),
    [
        (None, 4),
        ({"model_type": "a", "plant_id": ["P", "nowhere"]}, 2),
        ({"period": Between(week(1), week(1))}, 2),
        ({"period": Between(last=week(0))}, 2),
        ({"pct_error": [None, 0.1]}, 2),
        ({"sku_id": []}, 0),
    ],
)
def test_filters_accept_scalars_lists_and_ranges(backtest, filters, count):
    assert restrict(backtest, filters).count() == count
