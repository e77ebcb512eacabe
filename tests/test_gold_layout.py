from pathlib import Path

import pytest

from millcast.jobs import gold, report
from millcast.settings import Settings
from millcast.sources.schemas import get_schema
from millcast.workspace import Workspace


@pytest.mark.parametrize(
    ("transactional", "folder"), [("false", "copy-b"), ("true", "")]
)
def test_overwritten_gold_tables_use_configured_format_and_layout(
    spark, given_sources, tmp_path, transactional, folder
):
    # ORC stands in for a transactional format: this tests the storage layout, not the format's own guarantees.
    (tmp_path / "plan.toml").write_text(
        f'[gold]\nformat = "orc"\ntransactional = {transactional}\n'
    )
    settings = Settings.from_toml(tmp_path / "plan.toml")
    ws = Workspace(
        spark, given_sources, output_root=str(tmp_path / "lake"), settings=settings
    )
    table = ws.lake.gold("capacity_translation")

    report.ensure_fact(ws, "capacity_translation")
    assert (
        table.read().schema == get_schema("capacity_translation")
        and table.read().isEmpty()
    )

    published = table.publish(gold.line_load(ws))
    assert published.count() == spark.read.orc(f"{table.path}/{folder}").count() > 0
    assert Path(f"{table.path}.manifest").exists() != settings.gold.transactional
    assert ws.lake.gold("forecast_versions").format == "parquet"
