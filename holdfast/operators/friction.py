"""Analyse the causes, patterns and impact of SMS failures and integration errors.

``events`` is the normalised activity log. ``clean_events`` has also been deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    to_date,
    try_divide,
    unix_date,
    when,
)

from holdfast.functions.canonical import (
    INTEGRATION_ERROR,
    SMS_FAILED,
    SMS_SENT,
    SMS_TYPES,
    FAILURE_TYPES,
)
from holdfast.functions.json_text import extract_string_member
from holdfast.functions.timestamps import days, hour_start, month_start, to_seconds
from holdfast.operators.cleaning import (
    EVENT_KEY,
    count_events,
    dedupe_events,
    dedupe_app_events,
    filter_timestamped_events,
)
from holdfast.operators.ordered import (
    with_cumulative_aggregates,
    rank_by_count,
    slice_by_week,
)
from holdfast.operators.skew import lookup_join
from holdfast.sources.sizing import repartition_by_key, estimate_task_count


def _dedupe_with_metadata_field(
    events: DataFrame, event_types: Sequence[str], field: Column
) -> DataFrame:
    """Deduplicate events, extracting one metadata field first to avoid shuffling the JSON."""
    return dedupe_events(
        filter_timestamped_events(events, *event_types).select(
            *EVENT_KEY, "event_id", field
        )
    )


def rank_failure_reasons(events: DataFrame) -> DataFrame:
    """Rank the causes of each month's SMS failures and integration errors, most frequent first."""
    reason, error = (
        extract_string_member(col("metadata"), name) for name in ("reason", "error")
    )
    cause = when(col("event_type") == SMS_FAILED, reason).otherwise(error)
    group_columns = ["month_start", "event_type"]
    counts = (
        _dedupe_with_metadata_field(events, FAILURE_TYPES, cause.alias("cause"))
        .groupBy(
            month_start("event_timestamp").alias("month_start"), "event_type", "cause"
        )
        .agg(count("*").alias("n"), count_distinct("merchant_id").alias("n_merchants"))
    )
    return rank_by_count(counts, group_columns, item=["cause"]).selectExpr(
        *group_columns, "cause", "n", "n_merchants", "n / total AS share", "position"
    )


def detect_provider_incidents(
    events: DataFrame, baseline_days: int = 28, min_attempts: int = 20, factor: int = 2
) -> DataFrame:
    """Compute daily failure rates per provider and flag those above ``factor`` times baseline."""
    provider = extract_string_member(col("metadata"), "provider")
    failed_merchant = when(col("event_type") == SMS_FAILED, col("merchant_id"))
    daily_counts = (
        _dedupe_with_metadata_field(events, SMS_TYPES, provider.alias("provider"))
        .groupBy("provider", to_date("event_timestamp").alias("event_date"))
        .agg(
            count("*").alias("n_attempts"),
            count_events(SMS_FAILED).alias("n_failed"),
            count_distinct(failed_merchant).alias("n_merchants_hit"),
        )
    )
    date_window = Window.partitionBy("provider").orderBy(unix_date("event_date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    # Cross-multiply as decimals to avoid rounding and overflow.
    exceeds_threshold = (
        f"n_failed * past_attempts > {factor:d} * past_failed * n_attempts"
    )
    return (
        daily_counts.withColumn(
            "past_attempts",
            F.sum("n_attempts").over(baseline_window).cast("decimal(19)"),
        )
        .withColumn(
            "past_failed", F.sum("n_failed").over(baseline_window).cast("decimal(19)")
        )
        .selectExpr(
            *daily_counts.columns,
            "n_failed / n_attempts AS fail_rate",
            "double(past_failed) / double(past_attempts) AS baseline_rate",
            f"coalesce(n_attempts >= {min_attempts:d} AND {exceeds_threshold}, false) AS incident",
        )
    )


def compute_failure_rates_after_errors(
    events: DataFrame, exposure_seconds: int = 3600
) -> DataFrame:
    """Compute each merchant's SMS failure rate shortly after an integration error and otherwise.

    Events are bucketed into time blocks, and an error is replicated into the next block if its
    exposure period overlaps it. Blocks can then be processed independently, which spreads a hot
    merchant across many tasks.
    """
    block_seconds = 24 * exposure_seconds
    exposure_end_sql = f"second + if(is_error, {exposure_seconds:d}, 0)"
    blocks_sql = f"explode(sequence(second DIV {block_seconds}, ({exposure_end_sql}) DIV {block_seconds}))"
    block_window = Window.partitionBy("merchant_id", "block").orderBy("second")
    return (
        dedupe_app_events(
            filter_timestamped_events(events, *SMS_TYPES, INTEGRATION_ERROR)
        )
        .select(
            "merchant_id",
            to_seconds(col("event_timestamp")).alias("second"),
            expr(f"event_type = '{INTEGRATION_ERROR}' AS is_error"),
            expr(f"event_type = '{SMS_FAILED}' AS failed"),
        )
        .withColumn("block", expr(blocks_sql))
        .withColumn(
            "last_error", F.max(expr("if(is_error, second, NULL)")).over(block_window)
        )
        .where("NOT is_error")
        .withColumn(
            "exposed", expr(f"(second - last_error <= {exposure_seconds}) IS TRUE")
        )
        .groupBy("merchant_id")
        .agg(
            expr("count_if(exposed) AS exposed_attempts"),
            expr("count_if(exposed AND failed) AS exposed_failures"),
            expr("count_if(NOT exposed) AS other_attempts"),
            expr("count_if(NOT exposed AND failed) AS other_failures"),
        )
        .withColumn(
            "exposed_fail_rate", try_divide("exposed_failures", "exposed_attempts")
        )
        .withColumn("other_fail_rate", try_divide("other_failures", "other_attempts"))
    )


def compute_hourly_counts(clean_events: DataFrame, merchants: DataFrame) -> DataFrame:
    """Count sent SMS, failed SMS and errors per hour and country (null for unknown merchants)."""
    countries = merchants.select("merchant_id", "country")
    relevant_events = filter_timestamped_events(
        clean_events, *SMS_TYPES, INTEGRATION_ERROR
    )
    return (
        lookup_join(
            relevant_events,
            countries,
            "merchant_id",
            spread_by="event_timestamp",
            how="left",
        )
        .groupBy(hour_start("event_timestamp").alias("hour_start"), "country")
        .agg(
            count_events(SMS_SENT).alias("n_sent"),
            count_events(SMS_FAILED).alias("n_failed"),
            count_events(INTEGRATION_ERROR).alias("n_errors"),
        )
    )


def compute_daily_counts(clean_events: DataFrame) -> DataFrame:
    """Count SMS attempts, failed SMS and errors per merchant and ``day``."""
    dated_events = clean_events.withColumn("day", to_date("event_timestamp"))
    # Events stored as sorted key columns take a fraction of their raw log size, so scale up the
    # size-based task estimate.
    key = ("merchant_id", "day")
    num_tasks = estimate_task_count(clean_events, fan_out=4)
    return (
        repartition_by_key(dated_events, num_tasks, *key)
        .groupBy(*key)
        .agg(
            count_events(*SMS_TYPES).alias("n_attempts"),
            count_events(SMS_FAILED).alias("n_failed"),
            count_events(INTEGRATION_ERROR).alias("n_errors"),
        )
    )


def detect_window_alerts(
    daily_counts: DataFrame,
    window_days: int = 7,
    min_attempts: int = 5,
    min_errors: int = 5,
) -> DataFrame:
    """Return sliding windows with an SMS failure rate of at least 50% or repeated errors.

    Takes the output of :func:`compute_daily_counts`.
    """
    # Repartition before the explode so that the windows are summed without another shuffle.
    return (
        repartition_by_key(
            daily_counts,
            estimate_task_count(daily_counts, fan_out=window_days),
            "merchant_id",
        )
        .withColumn("age", explode(lit(list(range(window_days)))))
        .groupBy("merchant_id", date_sub("day", "age").alias("window_start"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_attempts", "n_failed", "n_errors")
            )
        )
        .selectExpr(
            "*",
            f"n_attempts >= {min_attempts:d} AND 2 * n_failed >= n_attempts AS sms_alert",
            f"n_errors >= {min_errors:d} AS error_alert",
        )
        .where("sms_alert OR error_alert")
    )


def trouble_before(
    cancels: DataFrame, clean_events: DataFrame, lookback_days: int
) -> DataFrame:
    """Add failure counts and the last failure time in the lookback window of each cancellation.

    The window runs from ``lookback_days`` before ``cancel_ts`` up to but excluding ``cancel_ts``.
    Its count is the cumulative count at its end minus that at its start. This avoids a range join
    between cancellations and events, however many of each a merchant has.
    """
    boundaries = cancels.select("merchant_id", "cancel_ts").distinct()
    boundaries = boundaries.withColumn("sign", explode(lit([-1, 1]))).withColumn(
        "event_timestamp",
        when(col("sign") < 0, col("cancel_ts") - days(lookback_days)).otherwise(
            col("cancel_ts")
        ),
    )
    timeline = filter_timestamped_events(clean_events, *FAILURE_TYPES).unionByName(
        boundaries, allowMissingColumns=True
    )
    cumulative = with_cumulative_aggregates(
        slice_by_week(timeline, "event_timestamp"),
        by=["merchant_id"],
        order=["event_timestamp", isnull("sign")],
        sums={
            "errors": expr(f"if(event_type = '{INTEGRATION_ERROR}', 1, 0)"),
            "failed": expr(f"if(event_type = '{SMS_FAILED}', 1, 0)"),
        },
        maxima={"trouble": expr("if(sign IS NULL, event_timestamp, NULL)")},
    )
    window_stats = (
        cumulative.where("sign IS NOT NULL")
        .groupBy("merchant_id", "cancel_ts")
        .agg(
            expr("sum(sign * errors_before) AS n_errors"),
            expr("sum(sign * failed_before) AS n_failed"),
            expr("max(trouble_before) AS latest"),
        )
        .withColumn(
            "last_trouble_ts", expr("if(n_errors + n_failed > 0, latest, NULL)")
        )
        .drop("latest")
    )
    return lookup_join(
        cancels, window_stats, ["merchant_id", "cancel_ts"], spread_by="event_id"
    )
