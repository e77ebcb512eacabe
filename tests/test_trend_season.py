import numpy as np
import pytest

from millcast.forecasting.models import trend_season

DAYS = np.tile(np.arange(-149.0, 1) * 7, (6, 1))
TONS = (
    50
    + 10 * np.sin(DAYS / 58)
    + np.random.default_rng(1).normal(0, 1, DAYS.shape) * np.arange(1, 7)[:, None]
)


@pytest.mark.parametrize("multiplies", [False, True])
def test_batch_fit_matches_individual_fits_when_series_converge_at_different_iterations(
    multiplies,
):
    batch_fit = trend_season._fit(TONS, DAYS, 0.3, 5, 0, multiplies)
    for i in range(len(TONS)):
        individual_fit = trend_season._fit(TONS[[i]], DAYS[[i]], 0.3, 5, 0, multiplies)
        assert all(
            batch_fit[name][i] == pytest.approx(individual_fit[name][0], rel=1e-7)
            for name in individual_fit
        )


@pytest.mark.parametrize("multiplies", [False, True])
def test_design_matrix_is_built_once_per_fit(monkeypatch, multiplies):
    trend_terms = trend_season._trend_terms(DAYS / -DAYS.min())
    seasonal_terms = np.sin(DAYS / 58)[:, None]
    calls, original_concatenate = [], np.concatenate
    monkeypatch.setattr(
        np,
        "concatenate",
        lambda arrays, **kwargs: calls.append(1)
        or original_concatenate(arrays, **kwargs),
    )
    trend_season._fit_posterior_mode(
        TONS / TONS.max(), trend_terms, seasonal_terms, 0.3, multiplies
    )
    assert len(calls) == 1


@pytest.mark.parametrize("multiplies", [False, True])
def test_only_series_with_identical_periods_share_design_matrix(
    monkeypatch, multiplies
):
    tons = np.tile(TONS, (8, 1))
    days = np.tile(DAYS, (8, 1))
    days[::5, :40] -= 21
    individual_fits = [
        trend_season._fit(tons[[i]], days[[i]], 0.3, 5, 0, multiplies)
        for i in range(len(tons))
    ]
    design_counts = []
    original_trend_terms = trend_season._trend_terms
    monkeypatch.setattr(
        trend_season,
        "_trend_terms",
        lambda time: design_counts.append(len(time)) or original_trend_terms(time),
    )
    for name, values in trend_season._fit(tons, days, 0.3, 5, 0, multiplies).items():
        assert values == pytest.approx(
            np.concatenate([fit[name] for fit in individual_fits]), rel=1e-7
        )
    assert design_counts == [2]


def test_additive_fit_solves_only_for_changepoints_and_recovers_parameters(monkeypatch):
    system_sizes = set()
    original_solve = np.linalg.solve
    monkeypatch.setattr(
        np.linalg,
        "solve",
        lambda lhs, rhs: system_sizes.add(lhs.shape[-1]) or original_solve(lhs, rhs),
    )
    tons = (
        80 + DAYS / 50 + 10 * np.cos(2 * np.pi * DAYS / trend_season.DAYS_PER_YEAR - 1)
    )
    fit = trend_season._fit(tons, DAYS, 0.3, 10, 0, False)
    fitted_params = [
        fit["level"][0],
        fit["slope"][0],
        fit["amplitudes"][0, 0],
        fit["phases"][0, 0],
    ]
    assert fitted_params == pytest.approx([80, 0.02, 10, 1], rel=1e-5)
    assert system_sizes == {25}


def test_multiplicative_fit_avoids_per_series_design_matrices_when_many_series_share_periods(
    monkeypatch,
):
    individual_fit = trend_season._fit(TONS[:1], DAYS[:1], 0.3, 5, 0, True)
    design_counts, original_vecmat = [], np.vecmat
    monkeypatch.setattr(
        np,
        "vecmat",
        lambda vector, design: design_counts.append(len(design))
        or original_vecmat(vector, design),
    )
    batch_fit = trend_season._fit(TONS[[0] * 20], DAYS[[0] * 20], 0.3, 5, 0, True)
    assert all(
        batch_fit[name][-1] == pytest.approx(individual_fit[name][0], rel=1e-7)
        for name in individual_fit
    )
    assert not design_counts
