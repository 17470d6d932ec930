"""Cancellation hazard model for currently paying merchants, trained on weekly snapshots."""

from datetime import date, timedelta
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_add,
    isnotnull,
    isnull,
    lead,
    lit,
    when,
)

from holdfast.config import AS_OF
from holdfast.functions.timestamps import start_of_day
from holdfast.models.churn import RECENCY_COLUMN
from holdfast.models.logistic import Objective, fit_logistic, with_probability
from holdfast.models.preprocessing import Vocabulary
from holdfast.operators.snapshots import SNAPSHOT_LABEL
from holdfast.runtime import checkpoint, create_small_df
from holdfast.sources.schemas import NUMERIC_FEATURES

NEVER_VIEWED_DAYS = 365
TENURE_BAND_STARTS = (0, 30, 60, 90)

# Minimum days since the last dashboard view for each engagement state.
ENGAGEMENT_STATES = {"active": 0, "cooling": 7, "silent": 21}
_CANCELLED = "cancelled"


def latest_monday(as_of: date) -> date:
    """Return the date of the last weekly snapshot before ``as_of``."""
    last_day = as_of - timedelta(days=1)
    return last_day - timedelta(days=last_day.weekday())


def _hazard_inputs() -> dict[str, Column]:
    """Build log-transformed features and one-hot tenure bands.

    Tenure is bucketed because risk is non-monotonic: it peaks at the churn cliff, then falls.
    """
    base_exprs = {name: name for name in NUMERIC_FEATURES}
    base_exprs[RECENCY_COLUMN] = f"coalesce({RECENCY_COLUMN}, {NEVER_VIEWED_DAYS})"
    features = {
        f"log_{name}": f"log1p(greatest({expr}, 0))"
        for name, expr in base_exprs.items()
    }
    for start, end in pairwise([*TENURE_BAND_STARTS, None]):
        upper_bound = f" AND tenure_days < {end}" if end else ""
        features[f"tenure_from_{start}"] = f"int(tenure_days >= {start}{upper_bound})"
    return {name: F.expr(expr) for name, expr in features.items()}


def predict_cancel_probabilities(
    snapshots: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Fit on all labelled snapshots and score the latest week's snapshots."""
    features = _hazard_inputs()
    features_df = checkpoint(snapshots).withColumns(features)
    train_df = features_df.where(isnotnull(SNAPSHOT_LABEL))
    (cancel_rate,) = train_df.agg(avg(SNAPSHOT_LABEL)).first()
    model = None
    if cancel_rate is not None and 0 < cancel_rate < 1:
        objectives = [Objective(lit(1.0))]
        (model,) = fit_logistic(
            train_df, SNAPSHOT_LABEL, list(features), Vocabulary({}), objectives
        )
    latest_df = features_df.where(col("snapshot_date") == latest_monday(as_of))
    return with_probability(latest_df, model, "cancel_probability").select(
        "merchant_id", "tenure_days", "cancel_probability"
    )


def compute_expected_revenue_loss(
    probabilities: DataFrame,
    periods: DataFrame,
    merchants: DataFrame,
    as_of: date = AS_OF,
    tasks: int | None = None,
) -> DataFrame:
    """Compute expected MRR loss per channel from :func:`predict_cancel_probabilities` output.

    All figures are as of ``snapshot_date``, the last Monday before ``as_of``. The standard
    deviation of the loss assumes that merchants cancel independently. All three inputs scale with
    the number of merchants, so setting ``tasks`` forces sort-merge joins with that many partitions
    and avoids broadcasting any of them.
    """
    snapshot_ts = start_of_day(lit(latest_monday(as_of)))
    is_open = isnull("end_ts") | (col("end_ts") > snapshot_ts)
    paying = periods.where((col("start_ts") <= snapshot_ts) & is_open)
    if tasks:
        probabilities, paying, merchants = (
            df.repartition(tasks, "merchant_id").hint("merge")
            for df in (probabilities, paying, merchants)
        )
    variance = "pow(monthly_price, 2) * cancel_probability * (1 - cancel_probability)"
    return (
        probabilities.join(paying, "merchant_id")
        .join(merchants, "merchant_id", "left")
        .groupBy(
            "acquisition_channel", lit(latest_monday(as_of)).alias("snapshot_date")
        )
        .agg(
            F.expr("count(*) AS n_paying"),
            F.expr("sum(monthly_price) AS mrr"),
            F.expr("sum(cancel_probability) AS expected_cancels"),
            F.expr("sum(monthly_price * cancel_probability) AS expected_lost_mrr"),
            F.expr(f"sqrt(sum({variance})) AS lost_mrr_deviation"),
        )
    )


def compute_engagement_transitions(
    snapshots: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Count week-over-week transitions from each engagement ``state`` to each ``next_state``."""
    thresholds_desc = reversed(ENGAGEMENT_STATES.items())
    days_inactive = coalesce(RECENCY_COLUMN, lit(NEVER_VIEWED_DAYS))
    state = coalesce(
        *(when(days_inactive >= start, name) for name, start in thresholds_desc)
    )
    # A merchant has at most one snapshot per calendar week.
    window = Window.partitionBy("merchant_id").orderBy("snapshot_date")
    still_paying = lead("snapshot_date").over(window) == date_add("snapshot_date", 7)
    next_state = when(still_paying, lead("state").over(window)).otherwise(_CANCELLED)
    return (
        snapshots.withColumn("state", state)
        .withColumn("next_state", next_state)
        .where(col("snapshot_date") < latest_monday(as_of))
        .groupBy("state", "next_state")
        .count()
    )


def forecast_cancellations(
    snapshots: DataFrame, as_of: date = AS_OF, weeks: int = 26
) -> DataFrame:
    """Forecast cumulative cancellation probability by week with a Markov chain of engagement."""
    states = [*ENGAGEMENT_STATES, _CANCELLED]
    counts = np.zeros((len(states), len(states)), dtype=np.int64)
    for state, next_state, count in compute_engagement_transitions(
        snapshots, as_of
    ).collect():
        counts[states.index(state), states.index(next_state)] = count
    totals = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        totals > 0, counts / np.maximum(totals, 1), np.eye(len(states))
    )
    rows = [
        (
            state,
            horizon,
            totals[index].item(),
            np.linalg.matrix_power(transition_matrix, horizon)[index, -1].item(),
        )
        for index, state in enumerate(ENGAGEMENT_STATES)
        for horizon in range(1, weeks + 1)
    ]
    schema = "state string, weeks_ahead int, n_moves bigint, cancel_probability double"
    return create_small_df(snapshots.sparkSession, rows, schema)
