"""Forecast each paying merchant's recovered sales for its next billing cycle."""

import math
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import accumulate
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    date_add,
    datediff,
    element_at,
    expr,
    isnull,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    sqrt,
    struct,
    to_date,
    when,
)

from holdfast.config import AS_OF, BILLING_CYCLE_DAYS
from holdfast.functions.health import SEASONAL_FACTORS, seasonal_factor
from holdfast.operators.revenue import aggregate_daily_sales
from holdfast.operators.skew import lookup_join
from holdfast.runtime import nested_literal
from holdfast.sources.tables import checkpoint_as_parquet

# After this many half-lives, further days no longer change a sum of weights in double precision.
_NEGLIGIBLE_HALF_LIVES = 64


@dataclass(frozen=True)
class ForecastConfig:
    """Forecast settings. ``prior_days`` is the weight of the industry prior, in days of sales."""

    half_life_days: float = 60.0
    prior_days: float = 3.0
    coverage: float = 0.8


def forecast_next_cycle(
    merchants: DataFrame,
    periods: DataFrame,
    sales: DataFrame,
    as_of: date = AS_OF,
    config: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Forecast sales for the first cycle starting on or after ``as_of``, using only earlier data.

    A merchant's daily level is the exponentially weighted mean of its seasonally adjusted sales
    over its whole paid period, shrunk towards the industry level when its history is short. The
    forecast is that level times the sum of the cycle's seasonal factors. A log-normal prediction
    interval accounts for both daily noise and uncertainty in the level.
    """
    paying = _get_paying_merchants(merchants, periods, as_of)
    levels = checkpoint_as_parquet(
        _with_merchant_sales_levels(paying, sales, as_of, config)
    )
    # Average in log space so that one very large merchant does not dominate its industry's level.
    peer_stats = levels.groupBy("peer_group").agg(
        expr("expm1(avg(log1p(own_level))) AS peer_level"),
        expr(
            "coalesce(sum(noise * exposure) / sum(if(noise >= 0, exposure, NULL)), 0) AS noise"
        ),
    )
    seasonal_sum = aggregate(
        sequence(lit(0), lit(BILLING_CYCLE_DAYS - 1)),
        lit(0.0),
        lambda acc, day: acc + seasonal_factor(date_add("cycle_start", day)),
    )
    effective_days = col("exposure") + config.prior_days
    level = (
        expr("own_level * exposure") + col("peer_level") * config.prior_days
    ) / effective_days
    sigma = sqrt(log1p(col("noise") * (1 / BILLING_CYCLE_DAYS + 1 / effective_days)))
    z = NormalDist().inv_cdf((1 + config.coverage) / 2)
    return (
        lookup_join(
            levels.drop("noise"), peer_stats, "peer_group", spread_by="merchant_id"
        )
        .withColumns({"forecast_sales": level * seasonal_sum, "spread": sigma})
        .selectExpr(
            "merchant_id",
            "cycle_start",
            f"date_add(cycle_start, {BILLING_CYCLE_DAYS - 1}) AS cycle_end",
            "monthly_price",
            "history_days",
            "forecast_sales",
            f"forecast_sales * exp(-{z}D * spread - spread * spread / 2) AS forecast_low",
            f"forecast_sales * exp({z}D * spread - spread * spread / 2) AS forecast_high",
            "if(monthly_price > 0, forecast_sales / monthly_price, NULL) AS forecast_roi",
            "forecast_sales < monthly_price AS below_price",
        )
    )


def _get_paying_merchants(
    merchants: DataFrame, periods: DataFrame, as_of: date
) -> DataFrame:
    paid_days = datediff(lit(as_of), to_date("start_ts"))
    return (
        periods.where(
            (paid_days > 0) & (isnull("end_ts") | (to_date("end_ts") >= as_of))
        )
        .join(merchants, "merchant_id", "left")
        .select(
            "merchant_id",
            "monthly_price",
            struct("industry").alias("peer_group"),
            date_add(lit(as_of), pmod(-paid_days, BILLING_CYCLE_DAYS)).alias(
                "cycle_start"
            ),
            paid_days.alias("history_days"),
        )
    )


def _with_merchant_sales_levels(
    paying: DataFrame, sales: DataFrame, as_of: date, config: ForecastConfig
) -> DataFrame:
    """Add each merchant's daily sales level (``own_level``), ``exposure`` and ``noise``.

    ``exposure`` is the weighted number of days observed, and ``noise`` is the squared coefficient
    of variation of daily sales. Days without a sales row count as zero sales.
    """
    decay = 0.5 ** (1 / config.half_life_days)
    n_weights = min(
        math.ceil(_NEGLIGIBLE_HALF_LIVES * config.half_life_days), as_of.toordinal() - 1
    )
    day_weights = (
        decay**age * SEASONAL_FACTORS.get((as_of - timedelta(days=age)).month, 1.0)
        for age in range(1, n_weights + 1)
    )
    cumulative_weights = nested_literal(list(accumulate(day_weights)), "array<double>")

    age = datediff(lit(as_of), "event_date")
    weighted_amount = F.pow(lit(decay), age) * col("amount")
    moments = (
        aggregate_daily_sales(sales.where(col("event_date") < as_of))
        .join(paying, "merchant_id", "right")
        .withColumn("weighted", when(age <= col("history_days"), weighted_amount))
        .groupBy(*paying.columns)
        .agg(
            F.sum("weighted").alias("total"),
            F.sum(expr("weighted * amount") / seasonal_factor("event_date")).alias(
                "squares"
            ),
        )
    )
    exposure = element_at(cumulative_weights, least("history_days", lit(n_weights)))
    return moments.withColumn("exposure", exposure).selectExpr(
        *paying.columns,
        "exposure",
        "greatest(total, 0) / exposure AS own_level",
        "if(total > 0, greatest(squares * exposure / (total * total) - 1, 0), NULL) AS noise",
    )
