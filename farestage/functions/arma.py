"""Maximum-likelihood ARMA estimation for a small batch of short series within one task.

The exact Gaussian likelihood is computed with the fast Kalman recursions of Morf, Sidhu and Kailath
(1974). Candidates are parameterized as partial autocorrelations (Jones, 1980), so every point of
the open unit cube is a stationary, invertible model. Arrays have one row per series and one column
per candidate, so all candidates are scored in a single vectorized pass over the days.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np

Order = tuple[int, int]

_GRID = np.arange(-19, 20) / 20
_COARSE_GRID = np.linspace(-0.9, 0.9, 5)
_LIMIT = 0.999
_FIRST_STEP = 0.025
_FINAL_STEP = 2e-4
_STRIDES = np.array([[0.5], [1], [2], [4]])
_LEAST_GAIN = 1e-8
_SERIES_AT_ONCE = 512
_SCORES_AT_ONCE = 20_000
_NEGLIGIBLE = 1e-9


@dataclass(frozen=True)
class Series:
    """A sparse series of ``length`` days: ``values`` on the sorted, 0-based ``days``, else 0."""

    length: int
    days: np.ndarray
    values: np.ndarray

    def differences(self) -> "Series":
        """Return the first differences of the series."""
        days, inverse = np.unique(
            np.append(self.days - 1, self.days), return_inverse=True
        )
        diffs = np.bincount(inverse, np.append(self.values, -self.values))
        in_range = (days >= 0) & (days < self.length - 1)
        return Series(self.length - 1, days[in_range], diffs[in_range])


@dataclass(frozen=True)
class _Batch:
    """A batch of series, longest first, with one ``values`` column per day stored in any series."""

    lengths: np.ndarray
    days: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, series_list: Sequence[Series]) -> "_Batch":
        days = np.unique(np.concatenate([series.days for series in series_list]))
        values = np.zeros((len(series_list), len(days)))
        for row, series in zip(values, series_list):
            row[np.searchsorted(days, series.days)] = series.values
        return cls(np.array([series.length for series in series_list]), days, values)

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: np.ndarray | slice) -> "_Batch":
        return _Batch(self.lengths[rows], self.days, self.values[rows])


def fit(series: Sequence[Series], orders: Sequence[Order]) -> list[list[dict]]:
    """Fit a zero-mean model of each ``(p, q)`` order to each series. No series may be all zeros.

    Pass ``orders`` in ascending order. The search then warm-starts from the lower-order fits, so a
    model's likelihood is never lower than that of a model nested in it.
    """
    models = [[] for _ in series]
    longest_first = sorted(range(len(series)), key=lambda index: -series[index].length)
    for start in range(0, len(series), _SERIES_AT_ONCE):
        indexes = longest_first[start : start + _SERIES_AT_ONCE]
        batch = _Batch.of([series[index] for index in indexes])
        fits = {}
        for p, q in orders:
            fits[p, q] = _pattern_search(
                batch, p, _get_initial_params(batch, p, q, fits)
            )
            for index, model in zip(indexes, _summarize_fits(batch, p, fits[p, q])):
                models[index].append(model)
    return models


def _get_initial_params(
    batch: _Batch, p: int, q: int, fits: dict[Order, np.ndarray]
) -> np.ndarray:
    """Select the best starting point from a grid and the zero-padded fits one order lower."""
    grid = _build_param_grid(_GRID if max(p, q) <= 1 else _COARSE_GRID, p + q)
    candidates = [_select_best_candidates(batch, p, grid[None])]
    for lower_order, new_term_index in (((p - 1, q), p - 1), ((p, q - 1), p + q - 1)):
        if lower_order in fits:
            candidates.append(np.insert(fits[lower_order], new_term_index, 0, axis=1))
    return _select_best_candidates(batch, p, np.stack(candidates, axis=1))


def _build_param_grid(values: Sequence[float], dimensions: int) -> np.ndarray:
    """Return all combinations of ``values``, sorted by L1 norm so ties favour simpler models."""
    return np.array(
        sorted(product(values, repeat=dimensions), key=lambda x: sum(map(abs, x)))
    )


def _pattern_search(batch: _Batch, p: int, centre: np.ndarray) -> np.ndarray:
    """Run a pattern search from each series' ``centre`` to a local likelihood maximum.

    The step size grows after an improvement and shrinks otherwise. Extra moves along ``momentum``
    follow narrow ridges where single steps would zigzag.
    """
    moves = _build_param_grid((-1, 0, 1), centre.shape[1])
    step = np.full(len(batch), _FIRST_STEP)
    momentum = np.zeros_like(centre)
    while (rows := np.flatnonzero(step >= _FINAL_STEP)).size:
        offsets = np.hstack(
            (step[rows, None, None] * moves, _STRIDES * momentum[rows, None])
        )
        best = _select_best_candidates(
            batch[rows], p, np.clip(centre[rows, None] + offsets, -_LIMIT, _LIMIT)
        )
        step_factor = np.where((best != centre[rows]).any(axis=1), 1.5, 0.4)
        step[rows] = np.minimum(step[rows] * step_factor, _LIMIT)
        momentum[rows] = 0.75 * momentum[rows] + best - centre[rows]
        centre[rows] = best
    return centre


def _select_best_candidates(
    batch: _Batch, p: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the best candidate for each series, scoring in chunks that fit the CPU cache."""
    per_series = np.broadcast_to(candidates, (len(batch), *candidates.shape[1:]))
    chunk_size = max(1, _SCORES_AT_ONCE // candidates.shape[1])
    chunks = [
        slice(start, start + chunk_size) for start in range(0, len(batch), chunk_size)
    ]
    # Keep candidates shared by all series as a single row, which halves the work.
    is_shared = len(candidates) == 1
    scores = [
        _score_candidates(
            batch[chunk], p, candidates if is_shared else per_series[chunk]
        )[0]
        for chunk in chunks
    ]
    scores = np.concatenate(scores)
    # Favour the first candidate, the current point, so rounding error cannot move the search.
    scores[:, 0] += _LEAST_GAIN + 1e-12 * np.abs(scores[:, 0])
    return per_series[np.arange(len(batch)), scores.argmax(axis=1)]


def _summarize_fits(batch: _Batch, p: int, fitted_params: np.ndarray) -> list[dict]:
    log_likelihood, variance, next_value = _score_candidates(
        batch, p, fitted_params[:, None]
    )[:, :, 0]
    return [
        {
            "ar": _pacf_to_ar_coefficients(params[:p]),
            "ma": _pacf_to_ma_coefficients(params[p:]),
            "log_likelihood": log_likelihood[row],
            "sigma2": variance[row],
            "next_value": next_value[row],
        }
        for row, params in enumerate(fitted_params)
    ]


def _pacf_to_ar_coefficients(pacf: Sequence) -> list:
    """Convert partial autocorrelations to autoregressive coefficients (Durbin-Levinson)."""
    coeffs = []
    for partial in pacf:
        coeffs = [a - partial * b for a, b in zip(coeffs, coeffs[::-1])] + [partial]
    return coeffs


def _pacf_to_ma_coefficients(pacf: np.ndarray) -> list:
    """Convert partial autocorrelations to invertible MA coefficients (plus-sign convention)."""
    return [-coeff for coeff in _pacf_to_ar_coefficients(-pacf)]


def _autocovariances(ar_pacf: np.ndarray, ma: list, count: int) -> list:
    """Return the first ``count`` autocovariances of an ARMA process with unit noise variance."""
    ar_autocov = [1 / np.prod(1 - ar_pacf**2, axis=0)]
    for lag in range(1, count + len(ma)):
        coeffs = _pacf_to_ar_coefficients(ar_pacf[:lag])
        ar_autocov.append(
            sum(coeff * autocov for coeff, autocov in zip(coeffs, ar_autocov[::-1]))
        )
    ma_terms = list(enumerate([1, *ma]))
    return [
        sum(
            a * b * ar_autocov[abs(lag + i - j)]
            for (i, a), (j, b) in product(ma_terms, ma_terms)
        )
        for lag in range(count)
    ]


def _score_candidates(batch: _Batch, p: int, candidates: np.ndarray) -> np.ndarray:
    """Return log-likelihood, noise variance MLE and one-step forecast per series and candidate."""
    pacf = np.ascontiguousarray(np.moveaxis(candidates, -1, 0))
    state_dim = max(p, len(pacf) - p, 1)
    ar, gain = np.zeros((2, state_dim, *candidates.shape[:2]))
    for lag, coeff in enumerate(_pacf_to_ar_coefficients(pacf[:p])):
        ar[lag] = coeff
    gamma = _autocovariances(
        pacf[:p], _pacf_to_ma_coefficients(pacf[p:]), state_dim + 1
    )
    for lag in range(state_dim):
        gain[lag] = gamma[lag + 1] - sum(ar[j] * gamma[lag - j] for j in range(lag))

    weighted_sse, log_variance_sum, next_value = _run_kalman_filter(
        batch, ar, gain, gamma[0]
    )
    lengths = batch.lengths[:, None]
    sigma2 = weighted_sse / lengths
    log_likelihood = (
        -(lengths * (np.log(2 * np.pi * sigma2) + 1) + log_variance_sum) / 2
    )
    return np.array([log_likelihood, sigma2, next_value])


def _run_kalman_filter(
    batch: _Batch, ar: np.ndarray, gain: np.ndarray, variance: np.ndarray
) -> np.ndarray:
    """Compute one-step-ahead predictions, starting from the stationary gain and variance.

    Returns the inverse-variance-weighted sum of squared errors, the sum of the log variances, and
    the last prediction. ``batch`` is sorted longest first, so the active series are its first rows.
    """

    def apply_transition(vector: np.ndarray) -> np.ndarray:
        propagated = ar * vector[0]
        propagated[:-1] += vector[1:]
        return propagated

    def has_converged() -> bool:
        return max(np.abs(delta).max(), np.abs(state).max()) < _NEGLIGIBLE

    delta, state = gain, np.zeros((len(ar), len(batch), ar.shape[-1]))
    weighted_sse, log_variance_sum = np.zeros_like(state[0]), np.zeros_like(variance)
    results = np.empty((3, *weighted_sse.shape))
    day = 0
    for length in np.unique(batch.lengths).tolist():
        num_active, day_range, day = (
            np.sum(batch.lengths >= length),
            range(day, length),
            length,
        )
        ar, gain, delta, state, variance, weighted_sse, log_variance_sum = (
            array[..., :num_active, :]
            for array in (
                ar,
                gain,
                delta,
                state,
                variance,
                weighted_sse,
                log_variance_sum,
            )
        )
        for observed in _iter_informative_days(
            batch[:num_active], day_range, has_converged
        ):
            error = observed - state[0]
            scaled_error, scaled_delta, propagated = (
                error / variance,
                delta[0] / variance,
                apply_transition(delta),
            )
            weighted_sse += error * scaled_error
            log_variance_sum += np.log(variance)
            state = apply_transition(state) + gain * scaled_error
            variance = np.maximum(variance - delta[0] * scaled_delta, 1)
            gain, delta = (
                gain - propagated * scaled_delta,
                propagated - gain * scaled_delta,
            )
        results[:, :num_active] = np.broadcast_arrays(
            weighted_sse, log_variance_sum, state[0]
        )
    return results


def _iter_informative_days(
    batch: _Batch, day_range: range, has_converged: Callable[[], bool]
) -> Iterator[np.ndarray | float]:
    """Yield daily observations, skipping the rest of a run of zeros once the filter converges.

    Otherwise, a single ticket dated 9999-12-31 would add millions of filter steps for its route.
    """
    in_range = (batch.days >= day_range.start) & (batch.days < day_range.stop)
    columns = np.flatnonzero(in_range & batch.values.any(axis=0))
    day = day_range.start
    for next_nonzero_day, column in zip(
        [*batch.days[columns], day_range.stop], [*columns, None]
    ):
        for num_zeros in range(1, next_nonzero_day - day + 1):
            yield 0.0
            if num_zeros % 100 == 0 and has_converged():
                break
        if column is not None:
            yield batch.values[:, column, None]
        day = next_nonzero_day + 1
