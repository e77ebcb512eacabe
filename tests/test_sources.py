"""Tests for source tables that are missing or deviate from their declared schema."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from millcast.jobs import gold, modelling, report
from millcast.queries import analytics, features, loading, plan
from millcast.settings import DEFAULTS, SourceLayout
from millcast.sources.schemas import conform_to_schema, get_schema
from millcast.workspace import Workspace
from tests.rows import (
    FIRST_MONDAY,
    read_via_manifest,
    table,
    collect_tuples,
    make_version_row,
    write_sources,
)

ORDER = {
    "period_date": FIRST_MONDAY,
    "plant_id": "P",
    "sku_id": "S",
    "tons": 4.0,
    "price_per_ton": 9.0,
}


@pytest.fixture
def sources(tmp_path) -> str:
    """Write only the required source tables and return their directory."""
    tables = {
        "demand_orders": [ORDER, ORDER],
        "forecast_versions": [make_version_row()],
        "master_sku": [{"sku_id": "S"}],
        "master_plant": [{"plant_id": "P"}],
    }
    return write_sources(tmp_path / "sources", tables)


def rewrite_source_table(sources: str, name: str, transform) -> None:
    path = Path(sources) / f"{name}.parquet"
    pq.write_table(transform(pq.read_table(path)), path)


def test_ingest_fails_on_missing_source_or_empty_table_list(spark, sources):
    with pytest.raises(FileNotFoundError, match="production_history"):
        loading.ingest_sources(spark, sources)
    with pytest.raises(ValueError, match="empty"):
        loading.ingest_sources(
            spark, sources, settings=replace(DEFAULTS, source_tables=())
        )


def test_additional_tables_are_cleaned_when_listed_in_source_tables(spark, tmp_path):
    row_by_table = {
        "shipments": ORDER,
        "master_customer": {"tier": "A"},
        "production_lines": {"line_id": "L1"},
    }
    sources = write_sources(
        tmp_path, {name: [row, row, {}] for name, row in row_by_table.items()}
    )
    counts_df = loading.bronze_tables(
        spark, sources, settings=replace(DEFAULTS, source_tables=tuple(row_by_table))
    )
    assert collect_tuples(counts_df) == [
        (name, 3, 2, 1) for name in sorted(row_by_table)
    ]


def test_conform_to_schema_rejects_unknown_table_and_missing_required_columns(spark):
    with pytest.raises(ValueError, match="no schema"):
        conform_to_schema(spark.range(1), "unheard_of")
    with pytest.raises(ValueError, match="required columns tons"):
        conform_to_schema(
            table(spark, "demand_orders", []).drop("tons"), "demand_orders"
        )


def test_feature_table_logs_and_skips_missing_optional_column(spark, sources, caplog):
    rewrite_source_table(
        sources, "demand_orders", lambda orders: orders.drop_columns("promo_flag")
    )
    features_df = features.feature_table_weekly(spark, sources)
    assert "promo_flag" in caplog.text and "promo_flag" not in features_df.columns
    assert collect_tuples(features_df, "tons", "price_per_ton") == [(4, 9)]


def test_string_dates_are_cast_and_deduplication_includes_undeclared_columns(
    spark, sources
):
    def apply_schema_drift(orders: pa.Table) -> pa.Table:
        with_string_dates = orders.set_column(
            0, "period_date", orders["period_date"].cast(pa.string())
        )
        return with_string_dates.append_column("line_no", pa.array([1, 2]))

    rewrite_source_table(sources, "demand_orders", apply_schema_drift)
    assert collect_tuples(Workspace(spark, sources).demand(), "period", "tons") == [
        (FIRST_MONDAY, 8)
    ]


def test_source_layout_supports_custom_format_path_and_column_names(spark, tmp_path):
    column_mapping = {"order_day": "period_date", "net_weight": "tons"}
    exported_df = table(spark, "demand_orders", [ORDER]).withColumnsRenamed(
        {target: source for source, target in column_mapping.items()}
    )
    exported_df.write.orc(str(tmp_path / "erp" / "orders"))
    layout = SourceLayout(
        "orc",
        paths={"demand_orders": "erp/orders"},
        columns={"demand_orders": column_mapping},
    )
    ws = Workspace(spark, tmp_path, settings=replace(DEFAULTS, sources=layout))
    assert collect_tuples(ws.actuals()) == [("P", "S", FIRST_MONDAY, 4)]


def test_market_segment_rule_applies_only_when_market_master_exists(spark, sources):
    rule = {
        "scenario_name": "home",
        "filter_type": "market_segment",
        "filter_value": "domestic",
        "include": True,
    }
    tables = {
        "demand_orders": [
            ORDER | {"market_id": "M1"},
            ORDER | {"sku_id": "T", "market_id": "M2"},
        ],
        "forecast_versions": [
            make_version_row(sku_id=sku) for sku in ("S", "T", "never ordered")
        ],
        "scenario_definitions": [rule],
    }
    write_sources(Path(sources), tables)
    assert analytics.scenario_comparison(spark, sources).count() == 3
    markets = [
        {"market_id": "M1", "market_segment": "domestic"},
        {"market_id": "M2", "market_segment": "imports"},
    ]
    write_sources(Path(sources), {"master_market": markets * 2})
    assert collect_tuples(analytics.scenario_comparison(spark, sources), "sku_id") == [
        ("S",)
    ]


def test_non_finite_values_are_treated_as_null(spark, sources):
    non_finite_orders = [
        ORDER | {"tons": float(value), "price_per_ton": float(value)}
        for value in ("nan", "inf", "-inf")
    ]
    write_sources(Path(sources), {"demand_orders": [ORDER, *non_finite_orders]})
    assert collect_tuples(
        Workspace(spark, sources).demand(), "tons", "price_per_ton"
    ) == [(4, 9)]


def test_inventory_accepts_quantity_column_alias(spark, sources):
    inventory = pa.table({"plant_id": ["P"], "sku_id": ["S"], "quantity": [250]})
    pq.write_table(inventory, Path(sources) / "inventory_finished_goods.parquet")
    assert collect_tuples(
        analytics.inventory_alignment(spark, sources), "excess_tons"
    ) == [(150,)]


def test_accepts_integer_tons_column(spark, sources):
    rewrite_source_table(
        sources,
        "demand_orders",
        lambda orders: orders.set_column(6, "tons", orders["tons"].cast(pa.int64())),
    )
    assert collect_tuples(Workspace(spark, sources).demand(), "tons") == [(4.0,)]


def test_nothing_is_written_when_budget_or_inventory_is_missing(
    spark, sources, tmp_path
):
    assert plan.budget_comparison(
        spark, sources, output_root=tmp_path / "lake"
    ).isEmpty()
    assert analytics.inventory_alignment(
        spark, sources, output_root=tmp_path / "lake"
    ).isEmpty()
    assert not (tmp_path / "lake").exists()


def test_missing_fact_tables_are_created_empty_and_existing_ones_are_preserved(
    spark, sources
):
    ws = Workspace(spark, sources)
    report.publish_dimensions(ws)
    waterfall_df = read_via_manifest(spark, ws.lake.gold("forecast_waterfall").path)
    assert (
        waterfall_df.schema == get_schema("forecast_waterfall")
        and waterfall_df.isEmpty()
    )
    assert report.get_latest_evaluation(ws).isEmpty()

    gold.append_accuracy(ws)
    gold.publish_waterfall(ws)
    report.publish_dimensions(ws)
    assert (
        report.get_latest_evaluation(ws).count()
        == ws.lake.gold("forecast_waterfall").read().count()
        == 1
    )


def test_backtest_skips_models_without_predictions(spark, sources):
    ws = Workspace(
        spark,
        sources,
        settings=replace(DEFAULTS, models=("sarima", "var", "exp_smoothing")),
    )
    predictions_df = table(
        spark, "predictions", [make_version_row(actual=-4.0, predicted=1.0)]
    )
    predictions_df.select(sorted(predictions_df.columns)).write.parquet(
        modelling.get_prediction_table(ws, "sarima").path
    )
    modelling.get_prediction_table(ws, "var").overwrite(predictions_df.limit(0))
    modelling.get_prediction_table(ws, "not_enabled").overwrite(predictions_df)
    assert collect_tuples(
        gold.publish_backtests(ws), "error", "abs_error", "pct_error"
    ) == [(5, 5, -1.25)]
