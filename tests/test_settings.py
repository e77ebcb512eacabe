from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest

from millcast.functions.periods import MONTHLY
from millcast.session import get_checkpoint_dir
from millcast.settings import DEFAULTS, Settings, TuningConfig


def write_settings_file(directory: Path, text: str) -> Path:
    path = directory / "settings.toml"
    path.write_text(text)
    return path


def test_settings_file_overrides_only_specified_keys(tmp_path):
    text = 'models = ["var"]\n[frequency]\nname = "monthly"\nlags = [1]\n[tuning]\nenabled = true'
    assert Settings.from_toml(write_settings_file(tmp_path, text)) == replace(
        DEFAULTS,
        models=("var",),
        frequency=replace(MONTHLY, lags=(1,)),
        tuning=TuningConfig(enabled=True),
    )


@pytest.mark.parametrize(
    "text",
    [
        "horison = 3",
        "horizon = 0",
        'frequency = "hourly"',
        'hierarchy = ["continent"]',
        "[tuning]\nfold = 2",
        '[tuning]\nmetric = "r2"',
    ],
)
def test_rejects_invalid_settings_file(tmp_path, text):
    with pytest.raises(ValueError):
        Settings.from_toml(write_settings_file(tmp_path, text))


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
