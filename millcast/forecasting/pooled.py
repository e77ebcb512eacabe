"""Training data for the pooled model, a single model fitted across all demand series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.forecasting.series import filter_known_periods, training_length
from millcast.functions.periods import Frequency
from millcast.functions.predicates import all_not_null
from millcast.operators.features import with_features
from millcast.operators.joins import join_lookup
from millcast.operators.ordering import with_row_number

UNSEEN_CODE = -1


def id_codes(series: DataFrame, grain: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Assign zero-based ordinal codes to the distinct ids of each grain column, in sorted order.

    The encodings stay in a DataFrame; a ``StringIndexer`` would hold every SKU in the memory of one process.
    """
    ids = series.unpivot([], list(grain), "id_column", "id").distinct()
    return with_row_number(ids, ["id"], "code", within=["id_column"]).withColumn(
        "code", F.col("code") - 1
    )


def encode_series_ids(
    series: DataFrame, encodings: DataFrame, grain: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the ordinal code of each grain column as ``<column>_enc``. Unseen ids get ``UNSEEN_CODE``."""
    for column in grain:
        lookup = encodings.filter(F.col("id_column") == column)
        joined = join_lookup(
            series,
            lookup.select(
                F.col("id").alias(column), F.col("code").alias(f"{column}_enc")
            ),
            [column],
        )
        series = joined.fillna({f"{column}_enc": UNSEEN_CODE})
    return series


def get_feature_names(
    frequency: Frequency, drivers: Sequence[str], grain: Sequence[str] = SERIES_KEY
) -> list[str]:
    """Return the names of the pooled model's feature columns."""
    return [
        *(f"{column}_enc" for column in grain),
        *(f"tons_lag_{lag}" for lag in frequency.lags),
        *(
            f"tons_roll_{statistic}_{size}"
            for size in frequency.windows
            for statistic in ("mean", "std")
        ),
        "month_sin",
        "month_cos",
        "quarter",
        *drivers,
    ]


def split_holdout(
    demand: DataFrame,
    frequency: Frequency,
    holdout_share: float,
    grain: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Return the periods of series that meet the minimum length, with ``is_test`` flagging each one's holdout."""
    series_window = Window.partitionBy(*grain).orderBy("period")
    n_periods = F.count("*").over(
        series_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    is_test = F.row_number().over(series_window) > training_length(
        n_periods, holdout_share
    )
    return (
        filter_known_periods(demand)
        .withColumns({"n_periods": n_periods, "is_test": is_test})
        .filter(F.col("n_periods") >= frequency.min_periods)
        .drop("n_periods")
    )


def build_training_rows(
    periods: DataFrame,
    codes: DataFrame,
    frequency: Frequency,
    drivers: Sequence[str],
    grain: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Add the pooled model's features and drop rows where any is null. ``codes`` comes from ``encode_series_ids``.

    Rolling windows end one row earlier than in the feature table, to avoid target leakage.
    """
    features = get_feature_names(frequency, drivers, grain)
    passthrough_columns = [
        name for name in periods.columns if name not in ("tons", *features)
    ]
    return (
        with_features(periods, frequency, grain, include_current=False)
        .join(codes, list(grain))
        .filter(all_not_null(features))
        .select(*passthrough_columns, "tons", *features)
    )
