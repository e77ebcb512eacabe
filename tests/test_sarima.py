import numpy as np
import pytest

from millcast.forecasting.models import sarima

TONS = 50 + np.random.default_rng(2).normal(0, 5, (30, 150)).cumsum(axis=1)
SARIMA_ORDERS = "1,1,1,1,1,1,52"


def test_periodograms_are_computed_once_per_fit(monkeypatch):
    input_shapes, original_rfft = [], np.fft.rfft
    monkeypatch.setattr(
        np.fft,
        "rfft",
        lambda values: input_shapes.append(values.shape) or original_rfft(values),
    )
    sarima._fit(TONS, SARIMA_ORDERS)
    assert [shape for shape in input_shapes if len(shape) == 2] == [(30, 97)]


def test_batch_fit_matches_individual_fits_when_series_converge_at_different_iterations():
    individual_partials = np.vstack(
        [sarima._fit(tons[None], SARIMA_ORDERS)["partials"] for tons in TONS]
    )
    assert sarima._fit(TONS, SARIMA_ORDERS)["partials"] == pytest.approx(
        individual_partials, rel=1e-7
    )
