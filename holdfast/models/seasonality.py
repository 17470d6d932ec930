"""Monthly seasonal sales factors, adjusted for changes in the merchant mix."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, month

from holdfast.models.numeric_rows import NumericRows
from holdfast.runtime import create_small_df

_MONTHS = 12

# Fixed-point updates have converged below the first value and may be extrapolated below the second.
_CONVERGENCE_TOLERANCE = 1e-13
_SLOW_CONVERGENCE_THRESHOLD = 1e-3

# Newton's method converges quadratically, so a step this small can be the last.
_NEWTON_STEP_TOLERANCE = 1e-6


class _FitStats(NamedTuple):
    """Per-month row count, total sales, residual (actual minus fitted sales) and log-likelihood.

    ``overlap`` is a month-by-month matrix of the fitted sales shared through common merchants.
    """

    n_rows: np.ndarray
    amounts: np.ndarray
    excess: np.ndarray
    likelihood: np.ndarray
    overlap: np.ndarray


def fit_seasonal_factors(sales_df: DataFrame) -> DataFrame:
    """Model each positive sales amount as a merchant level times a calendar-month factor.

    Levels and factors are updated alternately until convergence, and the factors are normalised to
    a mean of 1 over all rows. Sales are shuffled once, into one row per merchant, and each
    iteration scans only that aggregate.
    """
    months = range(1, _MONTHS + 1)
    merchant_totals = NumericRows(
        sales_df.where("recovered_sales_nzd > 0")
        .withColumn("month", month("event_date"))
        .groupBy("merchant_id")
        .agg(
            *(expr(f"count_if(month = {m}) AS n_{m}") for m in months),
            *(
                expr(f"sum(if(month = {m}, recovered_sales_nzd, 0)) AS sum_{m}")
                for m in months
            ),
        )
        .drop("merchant_id")
    )
    initial_stats = _compute_fit_stats(merchant_totals, np.zeros(_MONTHS))
    (observed_months,) = np.nonzero(initial_stats.n_rows)
    rows = []
    if len(observed_months):
        factors = np.exp(_solve_log_factors(merchant_totals, initial_stats))
        factors /= np.average(factors, weights=initial_stats.n_rows)
        rows = [
            (int(m) + 1, int(initial_stats.n_rows[m]), float(factors[m]))
            for m in observed_months
        ]
    return create_small_df(
        sales_df.sparkSession, rows, "calendar_month int, n_rows bigint, factor double"
    )


def _compute_fit_stats(
    merchant_totals: NumericRows, log_factors: np.ndarray
) -> _FitStats:
    factors = np.exp(log_factors)

    def compute_block_sums(block: np.ndarray) -> np.ndarray:
        counts, amounts = np.hsplit(block, 2)
        shares = counts * factors / (counts @ factors)[:, None]
        fitted = shares * amounts.sum(axis=1, keepdims=True)
        log_likelihood = amounts * np.log(np.where(counts > 0, shares, 1))
        totals = [
            values.sum(axis=0)
            for values in (counts, amounts, amounts - fitted, log_likelihood)
        ]
        return np.concatenate([*totals, fitted.T @ shares], axis=None)

    sums = merchant_totals.total(compute_block_sums, (4 + _MONTHS) * _MONTHS).reshape(
        -1, _MONTHS
    )
    if not np.isfinite(sums).all():
        raise ValueError("sales amounts are too extreme to fit seasonal factors to")
    return _FitStats(*sums[:4], overlap=sums[4:])


def _solve_log_factors(merchant_totals: NumericRows, stats: _FitStats) -> np.ndarray:
    """Return the log-factors that the fixed-point iteration converges to.

    Months that share merchants form connected components. Each component converges to its maximum
    likelihood estimate, which Newton's method finds in a few passes, but only up to a scale factor.
    The relative scale of the components is path-dependent, so fixed-point updates are run until
    convergence slows, and the remaining drift is computed analytically.
    """
    reachable = np.linalg.matrix_power(stats.overlap > 0, _MONTHS)
    components = [
        np.flatnonzero(months)
        for months in np.unique(reachable, axis=0)
        if months.any()
    ]
    log_factors = np.zeros(_MONTHS)
    prev_update_size = np.inf
    if len(components) == 1:
        return _maximise_likelihood(merchant_totals, log_factors, stats, components)

    while True:
        update = -np.log1p(-stats.excess / np.where(stats.n_rows > 0, stats.amounts, 1))
        update_size = np.abs(update).max()
        if update_size < _CONVERGENCE_TOLERANCE:
            return log_factors
        if 0.8 * prev_update_size < update_size < _SLOW_CONVERGENCE_THRESHOLD:
            break
        log_factors = log_factors + update
        prev_update_size = update_size
        stats = _compute_fit_stats(merchant_totals, log_factors)

    optimum = _maximise_likelihood(merchant_totals, log_factors, stats, components)
    likelihood_gains = (
        _compute_fit_stats(merchant_totals, optimum).likelihood - stats.likelihood
    )
    for months in components:
        delta = (optimum - log_factors)[months]
        optimum[months] = log_factors[months] + _apply_scale_drift(
            delta, update[months], stats.amounts[months], likelihood_gains[months].sum()
        )
    return optimum


def _maximise_likelihood(
    merchant_totals: NumericRows,
    log_factors: np.ndarray,
    stats: _FitStats,
    components: Sequence[np.ndarray],
) -> np.ndarray:
    """Run Newton's method, damping each step enough to guarantee that the likelihood increases."""
    while True:
        step = np.zeros(_MONTHS)
        for months in components:
            adjacency = stats.overlap[np.ix_(months, months)] * (
                1 - np.eye(len(months))
            )
            # Hold the first month fixed, since only the ratios between factors are identifiable.
            curvature = (np.diag(adjacency.sum(axis=1)) - adjacency)[1:, 1:]
            step[months[1:]] = np.linalg.solve(curvature, stats.excess[months[1:]])
        step_size = np.ptp(step)
        if step_size < _NEWTON_STEP_TOLERANCE:
            return log_factors + step
        log_factors = log_factors + step * np.log1p(step_size) / step_size
        stats = _compute_fit_stats(merchant_totals, log_factors)


def _apply_scale_drift(
    delta: np.ndarray, update: np.ndarray, amounts: np.ndarray, gain: float
) -> np.ndarray:
    """Shift a component's ``delta`` to the scale that the fixed-point iteration would converge to.

    A factor update increases the sales-weighted sum of the log-factors by exactly its gain in
    log-likelihood. The level update that follows gains ``rate`` times as much.
    """
    delta = delta - np.average(delta, weights=amounts)
    if not delta.any():
        return delta
    rate = np.clip(1 - (amounts * delta) @ update / (amounts @ delta**2), 0, 1)
    return delta + gain / (1 + rate) / amounts.sum()
