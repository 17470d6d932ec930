"""Streaming jobs that monitor failed SMS and integration errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    to_date,
    try_divide,
    when,
)

from holdfast.functions.canonical import (
    CANCEL,
    INTEGRATION_ERROR,
    SMS_FAILED,
    SMS_TYPES,
    FAILURE_TYPES,
)
from holdfast.operators import friction
from holdfast.operators.cleaning import (
    clean_subscription_events,
    filter_timestamped_events,
)
from holdfast.operators.episodes import merge_episodes, events_to_episodes
from holdfast.operators.skew import lookup_join
from holdfast.runtime import checkpoint
from holdfast.sources.batch_tables import KeyedTable
from holdfast.sources.schemas import SUBSCRIPTION_EVENTS
from holdfast.streaming.base import StreamJob


def _expand_merchant_days(
    df: DataFrame, ts_col: str, min_offset: int, max_offset: int
) -> DataFrame:
    """Return distinct (merchant_id, day) pairs within the inclusive day offsets of ``ts_col``."""
    days_df = df.select("merchant_id", to_date(ts_col).alias("day")).distinct()
    offsets_df = days_df.withColumn(
        "offset", explode(lit(list(range(min_offset, max_offset + 1))))
    )
    return offsets_df.select(
        "merchant_id", date_add("day", "offset").alias("day")
    ).distinct()


def _filter_to_merchant_days(
    df: DataFrame, ts_col: str, merchant_days_df: DataFrame
) -> DataFrame:
    """Filter ``df`` to the given (merchant_id, day) pairs.

    A merchant has a bounded number of real events per day, so the join key is not skewed.
    """
    dated_df = df.withColumn("day", to_date(ts_col))
    return dated_df.join(merchant_days_df, ["merchant_id", "day"], "left_semi").select(
        df.columns
    )


class HourlyHealthStream(StreamJob):
    """Incrementally counts sent SMS, failed SMS and errors per hour and country."""

    name = "hourly_sms_health"
    _KEY = {"hour_start": "timestamp_ntz", "country": "string"}
    _COUNTS = dict.fromkeys(("n_sent", "n_failed", "n_errors"), "bigint")

    @property
    def hours(self) -> KeyedTable:
        columns = self._KEY | self._COUNTS
        return KeyedTable(
            self.spark, f"{self.folder}/hours", columns, [*self._KEY], "hour_start"
        )

    def source(self) -> DataFrame:
        return self._event_stream(*SMS_TYPES, INTEGRATION_ERROR)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self._fresh_events(batch_df, batch_id)
        self.hours.add(
            friction.compute_hourly_counts(new_events_df, self.inputs.merchants),
            batch_id,
        )

    def result(self) -> DataFrame:
        fail_rate = try_divide("n_failed", expr("n_sent + n_failed"))
        return self.hours.read().withColumn("fail_rate", fail_rate)


class FrictionAlertStream(StreamJob):
    """Maintains per-merchant alerts for seven-day windows with mostly failed SMS or many errors.

    Each micro-batch adds its events to the daily counts and recomputes the affected windows, so
    late-arriving successful sends can also retract an alert.
    """

    name = "friction_alerts"
    window_days = 7
    _COUNTS = dict.fromkeys(("n_attempts", "n_failed", "n_errors"), "bigint")

    @property
    def alerts(self) -> KeyedTable:
        key = {"merchant_id": "bigint", "window_start": "date"}
        columns = (
            key | self._COUNTS | dict.fromkeys(("sms_alert", "error_alert"), "boolean")
        )
        return KeyedTable(
            self.spark, f"{self.folder}/alerts", columns, [*key], "window_start"
        )

    @property
    def daily(self) -> KeyedTable:
        key = {"merchant_id": "bigint", "day": "date"}
        return KeyedTable(
            self.spark, f"{self.folder}/daily", key | self._COUNTS, [*key], "day"
        )

    def source(self) -> DataFrame:
        return self._event_stream(*SMS_TYPES, INTEGRATION_ERROR)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.daily.add(
            friction.compute_daily_counts(self._fresh_events(batch_df, batch_id)),
            batch_id,
        )
        changed_df = self.daily.read_batch(batch_id)
        max_offset = self.window_days - 1
        if batch_id == 0:
            self.alerts.commit(self._alerts_of(changed_df), batch_id)
            return
        window_starts_df = checkpoint(
            _expand_merchant_days(changed_df, "day", -max_offset, 0)
        )
        window_days_df = _expand_merchant_days(
            changed_df, "day", -max_offset, max_offset
        )
        alerts_df = self._alerts_of(
            _filter_to_merchant_days(
                self.daily.read(days_of=window_days_df.select("day")),
                "day",
                window_days_df,
            )
        )
        stored_df = self.alerts.read(
            before=batch_id, days_of=window_starts_df.select("day")
        )
        old_df, new_df = (
            _filter_to_merchant_days(df, "window_start", window_starts_df)
            for df in (stored_df, alerts_df)
        )
        self.alerts.replace(old_df, new_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts_of(self, daily_df: DataFrame) -> DataFrame:
        return friction.detect_window_alerts(daily_df, self.window_days)


class ErrorBurstStream(StreamJob):
    """Sessionizes each merchant's errors and failed SMS into bursts.

    A late event can merge two bursts. Bursts are partitioned by start date (``filed_under``), which
    is null if the burst extends past the following day. A micro-batch therefore finds every burst
    it can affect by reading only the days around its events and the small null partition.
    """

    name = "error_bursts"
    max_gap_seconds = 1800

    @property
    def bursts(self) -> KeyedTable:
        key = {
            "merchant_id": "bigint",
            "first_ts": "timestamp_ntz",
            "filed_under": "date",
        }
        value_columns = {
            "last_ts": "timestamp_ntz",
            "n_errors": "bigint",
            "n_failed": "bigint",
        }
        return KeyedTable(
            self.spark,
            f"{self.folder}/bursts",
            key | value_columns,
            [*key],
            "filed_under",
        )

    def source(self) -> DataFrame:
        return self._event_stream(*FAILURE_TYPES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self._fresh_events(batch_df, batch_id)
        merchant_days_df = _expand_merchant_days(
            new_events_df, "event_timestamp", -2, 1
        )
        days_df = merchant_days_df.select(explode(array("day", lit(None))))
        merchants_df = new_events_df.select("merchant_id").distinct()
        stored_df = self.bursts.read(batch_id, days_df).join(
            merchants_df, "merchant_id", "left_semi"
        )
        new_episodes_df = events_to_episodes(
            new_events_df,
            n_errors=col("event_type") == INTEGRATION_ERROR,
            n_failed=col("event_type") == SMS_FAILED,
        )
        episodes_df = new_episodes_df.unionByName(stored_df.drop("filed_under"))
        merged_df = merge_episodes(episodes_df, self.max_gap_seconds)
        start_date = to_date("first_ts")
        partition_date = when(datediff(to_date("last_ts"), start_date) <= 1, start_date)
        self.bursts.replace(
            stored_df, merged_df.withColumn("filed_under", partition_date), batch_id
        )

    def result(self) -> DataFrame:
        return self.bursts.read().drop("filed_under")


class ErrorsBeforeCancelStream(StreamJob):
    """Enriches each cancellation with the failures from the preceding two weeks.

    The result is the same whether the billing log or the activity log arrives first.
    """

    name = "errors_before_cancel"
    lookback_days = 14
    _CANCEL = {
        "event_id": "bigint",
        "merchant_id": "bigint",
        "cancel_ts": "timestamp_ntz",
    }

    @property
    def cancels(self) -> KeyedTable:
        failure_columns = {
            "n_errors": "bigint",
            "n_failed": "bigint",
            "last_trouble_ts": "timestamp_ntz",
        }
        path = f"{self.folder}/cancels"
        return KeyedTable(
            self.spark,
            path,
            self._CANCEL | failure_columns,
            [*self._CANCEL],
            "cancel_ts",
        )

    def source(self) -> DataFrame:
        cancels_df = filter_timestamped_events(
            clean_subscription_events(self._stream(SUBSCRIPTION_EVENTS)), CANCEL
        )
        cancels_df = cancels_df.selectExpr(
            "event_id", "merchant_id", "event_timestamp AS cancel_ts"
        )
        return self._event_stream(*FAILURE_TYPES).unionByName(
            cancels_df, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events_df = self._fresh_events(
            batch_df.where("cancel_ts IS NULL"), batch_id
        )
        new_cancels_df = batch_df.where("cancel_ts IS NOT NULL").select(*self._CANCEL)
        if batch_id == 0:
            cancels_df = checkpoint(new_cancels_df)
            failures_df = new_events_df
        else:
            cancels_df = checkpoint(
                new_cancels_df.unionByName(
                    self._stored_cancels_after(new_events_df, batch_id)
                )
            )
            failures_df = self._trouble_near(cancels_df)
        self.cancels.commit(
            friction.trouble_before(cancels_df, failures_df, self.lookback_days),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.cancels.read()

    def _stored_cancels_after(self, events_df: DataFrame, batch_id: int) -> DataFrame:
        affected_days_df = _expand_merchant_days(
            events_df, "event_timestamp", 0, self.lookback_days
        )
        stored_df = self.cancels.read(
            before=batch_id, days_of=affected_days_df.select("day")
        )
        merchants_df = events_df.select("merchant_id").distinct()
        affected_df = lookup_join(
            stored_df, merchants_df, "merchant_id", "event_id", how="left_semi"
        )
        return affected_df.select(*self._CANCEL)

    def _trouble_near(self, cancels_df: DataFrame) -> DataFrame:
        lookback_days_df = _expand_merchant_days(
            cancels_df, "cancel_ts", -self.lookback_days, 0
        )
        failures_df = self._event_ledger().read(days_of=lookback_days_df.select("day"))
        return _filter_to_merchant_days(
            failures_df, "event_timestamp", lookback_days_df
        )
