"""Synthetic source tables for tests, with low-cardinality values to produce many ties, duplicates and nulls."""

import math
import random
from datetime import timedelta
from functools import cache

from tests.rows import NOON, make_version_row, week

PLANTS = ("P1", "P2", "p1")
MARKETS = ("M1", "M2", "m1", "UNKNOWN")
GROUPS = ("Coil", "Strip", "Unknown", "")
MODELS = ("sarima", "var", "Var")
LAST_WEEK = 149

# (plant, SKU) -> (weeks of history, baseline tons). History lengths fall on both sides of each training threshold.
SERIES = {
    ("P1", "A"): (150, 40),
    ("P2", "A"): (130, 12),
    ("p1", "a"): (129, 25),
    ("P1", "A "): (107, 7),
    ("P2", "B"): (106, 300),
    ("P1", "ﬀ"): (104, 9),
    ("P1", "𝔸"): (103, 9),
    ("P2", "constant"): (135, 5),
    ("P2", "zero"): (131, 0),
    ("P1", "returns"): (110, -3),
    ("P1", "once"): (1, 8),
    ("P2", "once too"): (1, 8),
    ("P1", ""): (3, 2),
}


def _add_dirty_rows(
    rows: list[dict], rng: random.Random, fraction: float
) -> list[dict]:
    """Return the rows shuffled together with duplicates, copies with one column set to null, and all-null rows."""
    count = math.ceil(len(rows) * fraction)
    rows_with_null = [
        row | {rng.choice(list(row)): None} for row in rng.sample(rows, count)
    ]
    all_rows = [
        *rows,
        *rows_with_null,
        *rng.sample(rows + rows_with_null, count),
        {},
        {},
    ]
    rng.shuffle(all_rows)
    return all_rows


def _random_series(rng: random.Random) -> dict:
    plant, sku = rng.choice([*SERIES, ("P9", "never ordered")])
    return {"plant_id": plant, "sku_id": sku}


def _random_period(rng: random.Random):
    return week(LAST_WEEK + rng.randint(-3, 4)) + timedelta(days=rng.random() < 0.1)


def _generate_orders(rng: random.Random) -> list[dict]:
    seasonal_orders, constant_orders = [], []
    for (plant, sku), (n_weeks, base_tons) in SERIES.items():
        is_constant = sku in ("constant", "zero") or n_weeks == 1
        for week_index in range(LAST_WEEK + 1 - n_weeks, LAST_WEEK + 1):
            for _ in range(1 if is_constant else rng.choice((1, 1, 2))):
                seasonal_factor = (
                    1
                    + 0.4 * math.sin(week_index * 2 * math.pi / 52)
                    + rng.gauss(0, 0.1)
                )
                tons = (
                    base_tons
                    if is_constant
                    else round(8 * base_tons * seasonal_factor)
                    / 8
                    * (rng.random() > 0.03)
                )
                order = {
                    "period_date": week(week_index) + timedelta(days=rng.randrange(7)),
                    "plant_id": plant,
                    "sku_id": sku,
                    "sku_group": rng.choice(GROUPS),
                    "customer_id": rng.choice(("C1", "C2", "C3")),
                    "market_id": None if sku == "once" else rng.choice(MARKETS),
                    "tons": float(tons) + 0.0,
                    "price_per_ton": (
                        900.0 if is_constant else round(rng.uniform(800, 1000), 1)
                    ),
                    "lead_time_days": (
                        14 if is_constant else rng.choice((7, 14, 21, 28, 999, None))
                    ),
                    "promo_flag": 0 if is_constant else int(rng.random() < 0.2),
                    "safety_stock_tons": (
                        None if plant == "P2" else rng.randrange(80) / 8
                    ),
                }
                (constant_orders if is_constant else seasonal_orders).append(order)
    return constant_orders + _add_dirty_rows(seasonal_orders, rng, 0.05)


def _generate_delivery(orders: list[dict], rng: random.Random) -> list[dict]:
    date_templates = (
        "{}",
        "{}",
        "{}",
        " {} ",
        "{} 23:59:59",
        "{} 24:00:00",
        "{}T00:00:00",
        "2023-02-29",
        "",
        "soon",
    )
    raw_tons = ("12", "-0.5", " 3.25 ", "7.125", "3,5", "2.0 t", "NaN", "1e3", ".5", "")
    rows = [
        order
        | {
            "period_date": rng.choice(date_templates).format(_random_period(rng)),
            "tons": rng.choice(raw_tons),
        }
        for order in rng.sample(orders, 120)
    ]
    new_series_order = {
        "period_date": str(week(LAST_WEEK + 1)),
        "plant_id": "P7",
        "sku_id": "new",
        "tons": "4",
    }
    return _add_dirty_rows([*rows, new_series_order], rng, 0.1)


def _generate_versions(rng: random.Random) -> list[dict]:
    """Generate forecast version rows.

    Covers a timestamp tie, a missing parent, a long lineage, two cycles and more snapshot dates than are retained.
    """
    version_specs = [
        (f"old-{age_days:02}", "system", 10 + age_days, f"old-{age_days + 1:02}")
        for age_days in range(23)
    ]
    version_specs += [
        ("z-earlier", "system", 2, ""),
        ("sales", "sales", 2, "z-earlier"),
        ("market", "market_adjusted", 1, "sales"),
        ("consensus", "consensus", 1, "z-earlier"),
        ("tie-a", "system", 0, ""),
        ("tie-b", "system", 0, ""),
        ("loop-a", "sales", 5, "loop-b"),
        ("loop-b", "consensus", 5, "loop-a"),
        ("into-loop", "market_adjusted", 5, "loop-a"),
        ("own-parent", "System", 0, "own-parent"),
    ]
    rows = []
    for version_id, version_type, age_days, parent_id in version_specs:
        for _ in range(250 if age_days < 3 else 8):
            tons = rng.choice(
                (None, 0.0, -2.5, 5.0, *(rng.randrange(400) / 8 for _ in range(8)))
            )
            delta = rng.choice((0.0, 0.0, 1.5, -60.0))
            factor = rng.choice((1.0, 1.0, 0.0, 1.25))
            values = {
                "period": _random_period(rng),
                "model_type": rng.choice(MODELS),
                "created_at": NOON - timedelta(days=age_days),
                "parent_version_id": parent_id,
                "forecast_tons": tons,
                "override_delta_tons": delta,
                "market_scale_factor": factor,
                "final_forecast_tons": (
                    None if tons is None else (tons + delta) * factor + 0.0
                ),
                "market_id": rng.choice((None, "stale")),
            }
            rows.append(
                make_version_row(
                    version_id, version_type, **_random_series(rng), **values
                )
            )
    return rows + rng.sample(rows, 60)


@cache
def odd_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Return the rows of all twelve source tables, keyed by table name."""
    rng = random.Random(seed)

    def generate_rows(
        count: int, *, series: bool = False, period: str | None = None, **choices
    ) -> list[dict]:
        rows = [
            (_random_series(rng) if series else {})
            | ({period: _random_period(rng)} if period else {})
            | {column: rng.choice(values) for column, values in choices.items()}
            for _ in range(count)
        ]
        return _add_dirty_rows(rows, rng, 0.3)

    orders = _generate_orders(rng)
    signals = [
        {
            "period": week(week_index),
            "construction_index": rng.uniform(90, 110),
            "interest_rate": week_index / 32,
            "inflation_rate": rng.uniform(1, 4) if week_index > 97 else None,
            "tariff_rate": 0.1,
        }
        for week_index in range(LAST_WEEK + 1)
        if week_index != 60
    ]
    filters = [
        ("plant_id", "P1"),
        ("plant_id", "P2"),
        ("plant_id", ""),
        ("sku_id", "A"),
        ("colour", "red"),
    ]
    filters += [
        ("model_type", "var"),
        ("market_id", "UNKNOWN"),
        ("market_id", "M1"),
        ("sku_group", "Coil"),
    ]
    scenario_rules = [
        {
            "scenario_name": name,
            "filter_type": column,
            "filter_value": value,
            "include": rng.random() < 0.6,
        }
        for name in ("base", "Base", "base ", "", "b", "c", "d", "e", "f", "g")
        for column, value in rng.choices(filters, k=rng.randint(1, 3))
    ]
    skus = [
        {
            "sku_id": sku,
            "sku_name": f"Product {sku}",
            "sku_group": rng.choice((*GROUPS, "Coil", None)),
        }
        for sku in ("A", "A ", "B", "constant", "zero", "once", "", "only listed")
    ]
    plants = [
        {"plant_id": "P1", "region": "North", "capacity_tons_month": 260.0},
        {"plant_id": "P2"},
        {"plant_id": "P9", "region": "South", "capacity_tons_month": 0.0},
    ]
    return {
        "demand_orders": orders,
        "incoming_orders": _generate_delivery(orders, rng),
        "forecast_versions": _generate_versions(rng),
        "production_history": generate_rows(
            70,
            series=True,
            period="period_date",
            line_id=("L1", "L2"),
            width_inches=(0.0, 36.0, 48.0),
            line_speed_fpm=(0.0, 250.0, None),
            produced_tons=(0.0, 0.0, 4.0, 9.0, -4.0),
        ),
        "budget_volumes": generate_rows(
            80,
            series=True,
            period="period",
            sku_group=GROUPS,
            market_id=MARKETS,
            budget_tons=(0.0, 20.0, -5.0),
        ),
        "inventory_finished_goods": generate_rows(
            14, series=True, on_hand_tons=(0.0, -3.0, 10.0, 60.0, 900.0)
        ),
        "sales_overrides": generate_rows(
            60,
            series=True,
            period="period",
            override_delta_tons=(5.0, -80.0, 0.0),
            created_by=("x", "y"),
        ),
        "market_adjustments": generate_rows(
            30, period="period", market_id=MARKETS, scale_factor=(0.0, 0.9, 1.0, 1.1)
        ),
        "external_signals": _add_dirty_rows(signals, rng, 0.2),
        "scenario_definitions": _add_dirty_rows(scenario_rules, rng, 0.3),
        "master_sku": skus + skus[:3],
        "master_plant": plants + plants[:1],
    }
