"""Declared schemas for all tables exchanged with external systems."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millcast.columns import DRIVER_COLUMNS, SERIES_KEY, SIGNAL_COLUMNS

TEXT = StringType()
NUMBER = DoubleType()
WHOLE = LongType()
DATE = DateType()
TIME = TimestampType()
FLAG = BooleanType()


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ORDER_LINE_FIELDS = {
    "period_date": DATE,
    "plant_id": TEXT,
    "sku_id": TEXT,
    "sku_group": TEXT,
    "customer_id": TEXT,
    "market_id": TEXT,
    "tons": NUMBER,
    "price_per_ton": NUMBER,
    "lead_time_days": WHOLE,
    "promo_flag": WHOLE,
    "safety_stock_tons": NUMBER,
}
_SERIES_FIELDS = {"plant_id": TEXT, "sku_id": TEXT}
_FORECAST_KEY_FIELDS = {**_SERIES_FIELDS, "period": DATE, "model_type": TEXT}

SCHEMAS = {
    "demand_orders": build_schema(**_ORDER_LINE_FIELDS),
    "incoming_orders": build_schema(
        **{**_ORDER_LINE_FIELDS, "period_date": TEXT, "tons": TEXT}
    ),
    "shipments": build_schema(**_ORDER_LINE_FIELDS, shipped_date=DATE),
    "production_history": build_schema(
        period_date=DATE,
        **_SERIES_FIELDS,
        line_id=TEXT,
        width_inches=NUMBER,
        line_speed_fpm=NUMBER,
        produced_tons=NUMBER,
    ),
    "production_lines": build_schema(
        line_id=TEXT,
        plant_id=TEXT,
        line_name=TEXT,
        max_speed_fpm=NUMBER,
        max_width_inches=NUMBER,
    ),
    "budget_volumes": build_schema(
        period=DATE,
        **_SERIES_FIELDS,
        sku_group=TEXT,
        market_id=TEXT,
        budget_tons=NUMBER,
    ),
    "inventory_finished_goods": build_schema(
        sku_id=TEXT,
        plant_id=TEXT,
        sku_group=TEXT,
        on_hand_tons=NUMBER,
        snapshot_date=DATE,
    ),
    "sales_overrides": build_schema(
        period=DATE,
        **_SERIES_FIELDS,
        override_delta_tons=NUMBER,
        override_reason=TEXT,
        created_by=TEXT,
    ),
    "market_adjustments": build_schema(
        market_id=TEXT, period=DATE, scale_factor=NUMBER, adjustment_reason=TEXT
    ),
    "external_signals": build_schema(
        period=DATE, **dict.fromkeys(SIGNAL_COLUMNS, NUMBER)
    ),
    "scenario_definitions": build_schema(
        scenario_name=TEXT, filter_type=TEXT, filter_value=TEXT, include=FLAG
    ),
    "master_sku": build_schema(
        sku_id=TEXT,
        sku_name=TEXT,
        sku_group=TEXT,
        base_width_inches=NUMBER,
        base_weight_lbs=NUMBER,
        unit_of_measure=TEXT,
    ),
    "master_plant": build_schema(
        plant_id=TEXT, plant_name=TEXT, region=TEXT, capacity_tons_month=NUMBER
    ),
    "master_customer": build_schema(
        customer_id=TEXT, customer_name=TEXT, market_id=TEXT, region=TEXT, tier=TEXT
    ),
    "master_market": build_schema(
        market_id=TEXT, market_name=TEXT, market_segment=TEXT
    ),
    "actuals": build_schema(**_SERIES_FIELDS, period=DATE, tons=NUMBER),
    "raw_forecasts": build_schema(**_FORECAST_KEY_FIELDS, forecast_tons=NUMBER),
    "predictions": build_schema(
        **_FORECAST_KEY_FIELDS, actual=NUMBER, predicted=NUMBER
    ),
    "forecast_versions": build_schema(
        **_SERIES_FIELDS,
        period=DATE,
        forecast_tons=NUMBER,
        model_type=TEXT,
        version_type=TEXT,
        version_id=TEXT,
        snapshot_month=DATE,
        created_by=TEXT,
        created_at=TIME,
        parent_version_id=TEXT,
        override_delta_tons=NUMBER,
        market_scale_factor=NUMBER,
        final_forecast_tons=NUMBER,
        market_id=TEXT,
    ),
    "reporting_actuals_vs_forecast": build_schema(
        **_FORECAST_KEY_FIELDS,
        version_type=TEXT,
        version_id=TEXT,
        forecast_tons=NUMBER,
        actual_tons=NUMBER,
        abs_error=NUMBER,
        pct_error=NUMBER,
        variance=NUMBER,
        is_future=FLAG,
        snapshot_date=DATE,
    ),
    "capacity_translation": build_schema(
        **_SERIES_FIELDS,
        period=DATE,
        line_id=TEXT,
        forecast_tons=NUMBER,
        lineal_feet=NUMBER,
        production_hours=NUMBER,
        **{
            f"{statistic}_{measure}": NUMBER
            for measure in ("width", "speed")
            for statistic in ("avg", "min", "max")
        },
    ),
    "backtest_predictions": build_schema(
        **_FORECAST_KEY_FIELDS,
        actual=NUMBER,
        predicted=NUMBER,
        error=NUMBER,
        abs_error=NUMBER,
        pct_error=NUMBER,
    ),
    "forecast_waterfall": build_schema(
        **_FORECAST_KEY_FIELDS,
        snapshot_month=DATE,
        baseline_tons=NUMBER,
        override_delta_tons=NUMBER,
        market_scale_factor=NUMBER,
        consensus_tons=NUMBER,
        actual_tons=NUMBER,
    ),
    "accuracy_tracking": build_schema(
        **_SERIES_FIELDS,
        version_id=TEXT,
        snapshot_month=DATE,
        model_type=TEXT,
        version_type=TEXT,
        n_periods=WHOLE,
        **dict.fromkeys(("mape", "bias", "rmse", "mae", "r2"), NUMBER),
        evaluated_at=TIME,
    ),
}

# Alternative source column names, mapped to their declared names.
COLUMN_ALIASES = {
    "budget_volumes": {"tons": "budget_tons"},
    "inventory_finished_goods": {"quantity": "on_hand_tons"},
    "sales_overrides": {"override_tons": "override_delta_tons"},
}

# Declared columns that may be missing from the input.
OPTIONAL_COLUMNS = {
    "demand_orders": DRIVER_COLUMNS,
    "incoming_orders": DRIVER_COLUMNS,
    "shipments": DRIVER_COLUMNS,
    "external_signals": SIGNAL_COLUMNS,
    "forecast_versions": ("market_id",),
    "inventory_finished_goods": ("sku_group", "snapshot_date"),
    "market_adjustments": ("adjustment_reason",),
    "sales_overrides": ("override_reason", "created_by"),
}

# (stored, declared) type pairs that the Parquet reader can widen losslessly.
_TYPE_WIDENINGS = {
    (IntegerType(), WHOLE),
    (IntegerType(), NUMBER),
    (FloatType(), NUMBER),
}


def get_schema(table: str, grain: Sequence[str] = SERIES_KEY) -> StructType:
    """Return a table's declared schema. For a non-default ``grain``, its columns replace plant and SKU."""
    if table not in SCHEMAS:
        raise ValueError(f"no schema is declared for table {table!r}")
    if tuple(grain) == SERIES_KEY:
        return SCHEMAS[table]
    non_key_types = {
        field.name: field.dataType
        for field in SCHEMAS[table]
        if field.name not in SERIES_KEY
    }
    return build_schema(**dict.fromkeys(grain, TEXT), **non_key_types)


def build_read_schema(table: str, stored_schema: StructType) -> StructType:
    """Build a read schema by widening the stored columns to their declared types where possible.

    A column keeps its stored type if it is undeclared or would need an explicit cast.
    """
    declared_types = {field.name: field.dataType for field in get_schema(table)}
    stored_types = {field.name: field.dataType for field in stored_schema}
    widened_types = {
        name: declared_types[name]
        for name in stored_types
        if (stored_types[name], declared_types.get(name)) in _TYPE_WIDENINGS
    }
    return build_schema(**stored_types | widened_types)


def cast_to_declared_types(
    df: DataFrame, table: str, grain: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Resolve column aliases and cast columns to their declared types. Values that fail to cast become null."""
    schema = get_schema(table, grain)
    aliases = {
        alias: name
        for alias, name in COLUMN_ALIASES.get(table, {}).items()
        if name not in df.columns
    }
    df = df.withColumnsRenamed(aliases) if aliases else df
    actual_types = {field.name: field.dataType for field in df.schema}
    missing_columns = [
        name
        for name in schema.names
        if name not in actual_types and name not in OPTIONAL_COLUMNS.get(table, ())
    ]
    if missing_columns:
        raise ValueError(
            f"table {table!r} lacks the required columns {', '.join(missing_columns)}"
        )
    casts = {
        field.name: F.col(field.name).try_cast(field.dataType)
        for field in schema
        if actual_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def conform_to_schema(
    df: DataFrame, table: str, grain: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Cast and select the declared columns in schema order, filling missing optional columns with null."""
    typed_df = cast_to_declared_types(df, table, grain)
    return typed_df.select(
        [
            (
                field.name
                if field.name in typed_df.columns
                else F.lit(None).cast(field.dataType).alias(field.name)
            )
            for field in get_schema(table, grain)
        ]
    )
