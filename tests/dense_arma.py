"""Slow reference ARMA likelihoods and forecasts, computed from the full covariance matrix."""

from decimal import Decimal, localcontext

import numpy as np


def covariance(ar, ma, size: int) -> np.ndarray:
    """Return the covariance matrix of ``size`` consecutive values at unit noise variance."""
    order = max(len(ar), len(ma) + 1)
    transition = np.eye(order, k=1)
    ma_coeffs = np.zeros(order)
    transition[: len(ar), 0], ma_coeffs[: len(ma) + 1] = ar, [1, *ma]
    lyapunov_system = np.eye(order**2) - np.kron(transition, transition)
    state_cov = np.linalg.solve(
        lyapunov_system, np.outer(ma_coeffs, ma_coeffs).ravel()
    ).reshape(order, order)
    autocov = []
    for _ in range(size):
        autocov.append(state_cov[0, 0])
        state_cov = transition @ state_cov
    return np.array(autocov)[np.abs(np.subtract.outer(range(size), range(size)))]


def noise_variance(values, ar, ma) -> float:
    """Return the maximum likelihood estimate of the noise variance."""
    return (
        values @ np.linalg.solve(covariance(ar, ma, len(values)), values) / len(values)
    )


def log_likelihood(values, ar, ma) -> float:
    """Return the Gaussian log-likelihood at the maximum likelihood noise variance."""
    log_determinant = np.linalg.slogdet(covariance(ar, ma, len(values)))[1]
    per_obs_term = np.log(2 * np.pi * noise_variance(values, ar, ma)) + 1
    return -(len(values) * per_obs_term + log_determinant) / 2


def precise_log_likelihood(values, ar, ma) -> float:
    """Compute :func:`log_likelihood` with 60-digit precision, for near-singular covariances.

    Supports AR and MA orders up to 2.
    """
    with localcontext() as context:
        context.prec = 60
        phi1, phi2, *_ = map(Decimal, [*ar, 0, 0])
        rho1 = phi1 / (1 - phi2)
        variance = 1 / (1 - phi1 * rho1 - phi2 * (phi1 * rho1 + phi2))
        ar_autocov = [variance, variance * rho1]
        while len(ar_autocov) < len(values) + 3:
            ar_autocov.append(phi1 * ar_autocov[-1] + phi2 * ar_autocov[-2])
        ma_terms = list(enumerate(map(Decimal, [1, *ma])))
        autocov = [
            sum(
                a * b * ar_autocov[abs(lag + i - j)]
                for i, a in ma_terms
                for j, b in ma_terms
            )
            for lag in range(len(values) + 1)
        ]

        values = [Decimal(float(value)) for value in values]
        weights, error_var, sum_squares, log_determinant = [], autocov[0], 0, 0
        for t, value in enumerate(values):
            error = value - sum(w * values[t - 1 - i] for i, w in enumerate(weights))
            sum_squares, log_determinant = (
                sum_squares + error**2 / error_var,
                log_determinant + error_var.ln(),
            )
            pacf = (
                autocov[t + 1] - sum(w * autocov[t - i] for i, w in enumerate(weights))
            ) / error_var
            weights = [a - pacf * b for a, b in zip(weights, weights[::-1])] + [pacf]
            error_var *= 1 - pacf**2
    per_obs_term = np.log(2 * np.pi * float(sum_squares) / len(values)) + 1
    return -(len(values) * per_obs_term + float(log_determinant)) / 2


def forecast(series, phi: float, theta: float, steps: int) -> np.ndarray:
    """Forecast the next ``steps`` values of a series whose first differences are ARMA(1,1)."""
    differences = np.diff(series)
    num_obs = len(differences)
    joint_cov = covariance([phi], [theta], num_obs + steps)
    predicted_diffs = joint_cov[num_obs:, :num_obs] @ np.linalg.solve(
        joint_cov[:num_obs, :num_obs], differences
    )
    return series[-1] + np.cumsum(predicted_diffs)
