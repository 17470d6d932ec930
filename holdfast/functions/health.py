"""Merchant health metrics: ratios and fixed-weight scoring formulas."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    element_at,
    exp,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from holdfast.config import PRO_PRICE


class ScorecardTerm(NamedTuple):
    """A scorecard term that adds ``weight * (value - centre)`` to the log-odds."""

    weight: float
    centre: float


# Churn scorecard parameters: the intercept, the terms and the bounds the risk is clamped to.
SCORECARD_INTERCEPT = 0.55
SCORECARD_TERMS = {
    "roi": ScorecardTerm(-1.7, 1.0),
    "fail_rate": ScorecardTerm(3.6, 0.10),
    "error_rate": ScorecardTerm(1.8, 0.06),
    "tech_risk": ScorecardTerm(0.9, 0.25),
    "engagement": ScorecardTerm(-0.8, 0.5),
}
SCORECARD_LIMITS = (0.03, 0.95)

# Seasonal sales multiplier by calendar month. Unlisted months have a factor of 1.
SEASONAL_FACTORS = {11: 1.35, 12: 1.35, 1: 0.85}


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 where the ratio is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sms_fail_rate(failed: Column | str, sent: Column | str) -> Column:
    """Return failed SMS per *sent* SMS. The rate can exceed 1, and is 0 when none were sent."""
    return ratio_or_zero(failed, sent)


def roi_ratio(sales: Column, is_pro: Column, price: float = PRO_PRICE) -> Column:
    """Return recovered sales divided by the Pro price, or null for non-Pro merchants."""
    return when(is_pro == 1, sales / price)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1.0 / (1.0 + exp(-log_odds))


def flag_at_threshold(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 for a score at or above the threshold, otherwise 0."""
    return (score >= threshold).cast("int")


def scorecard_risk(**features: Column) -> Column:
    """Compute churn risk from any subset of the features in ``SCORECARD_TERMS``."""
    log_odds = lit(SCORECARD_INTERCEPT)
    for name, value in features.items():
        weight, centre = SCORECARD_TERMS[name]
        log_odds += weight * (value - centre)
    min_risk, max_risk = SCORECARD_LIMITS
    return greatest(lit(min_risk), least(lit(max_risk), sigmoid(log_odds)))


def seasonal_factor(
    day: Column | str, factors: Mapping[int, float] = SEASONAL_FACTORS
) -> Column:
    """Look up the seasonal factor for the calendar month of ``day``."""
    monthly_factors = lit([float(factors.get(month, 1.0)) for month in range(1, 13)])
    return element_at(monthly_factors, F.month(day))
