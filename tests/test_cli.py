from pathlib import Path

import pytest

from millcast.cli import main
from millcast.streaming.followers import WeeklyDemand
from tests.rows import FIRST_MONDAY, collect_tuples, write_parquet


@pytest.fixture
def millcast(lake, odd_sources, capsys):
    """Return a function that runs a CLI command on the edge-case sources and returns its stdout lines."""

    def run(*args: str) -> list[str]:
        main([*args, f"--sources={odd_sources}", f"--output={lake.root}"])
        return capsys.readouterr().out.splitlines()

    return run


def test_run_stops_at_requested_stage_and_resumes(millcast, lake, tmp_path):
    settings_path = tmp_path / "settings.toml"
    root = Path(lake.root)
    settings_path.write_text(
        'models = ["trailing_mean"]\nsource_tables = ["demand_orders"]'
    )
    command = ["train", f"--settings={settings_path}", "--run-id=r1"]
    millcast(*command, "--until=bronze")
    assert (root / "bronze" / "demand_orders").exists() and not (
        root / "silver"
    ).exists()
    millcast(*command)
    assert [path.name for path in (root / "models").iterdir()] == ["trailing_mean"]


@pytest.mark.parametrize("name", ["plan", "plan.profit", "nowhere.grand_totals"])
def test_export_rejects_unknown_query(millcast, name):
    with pytest.raises(SystemExit):
        millcast("export", name)


def test_follow_exits_after_processing_available_files(millcast, lake, tmp_path):
    order_line = {
        "period_date": FIRST_MONDAY,
        "plant_id": "P",
        "sku_id": "S",
        "tons": 4.0,
    }
    write_parquet(
        tmp_path / "inbox" / "first.parquet", "demand_orders", [order_line, order_line]
    )
    millcast("follow", f"--inbox={tmp_path / 'inbox'}")
    assert collect_tuples(WeeklyDemand(lake).read(), "tons", "n_orders") == [(4, 1)]
