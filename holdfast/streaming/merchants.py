"""Streaming jobs that maintain each merchant's subscription state, early risk and engagement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lead, lit

from holdfast.config import FeatureConfig
from holdfast.functions.canonical import DASHBOARD_VIEW
from holdfast.functions.timestamps import SECONDS_PER_DAY, full_days_between
from holdfast.operators import features
from holdfast.operators.cleaning import (
    clean_subscription_events,
    filter_timestamped_events,
)
from holdfast.operators.episodes import merge_episodes, events_to_episodes
from holdfast.operators.incremental import find_affected_assessments
from holdfast.operators.scorecard import early_risk
from holdfast.operators.subscriptions import get_current_states
from holdfast.runtime import run_concurrently, checkpoint, create_small_df
from holdfast.sources.batch_tables import AppendTable, KeyedTable
from holdfast.sources.schemas import (
    APP_EVENTS,
    FACT_TABLES,
    FEATURE_COLUMNS,
    LABEL,
    MERCHANTS,
    SALES,
    SUBSCRIPTION_EVENTS,
    from_records,
    to_records,
    union_all,
)
from holdfast.sources.tables import TableSet
from holdfast.streaming.base import StreamJob


class SubscriptionStateStream(StreamJob):
    """Keeps each merchant's current plan. Spark's state store holds one row per merchant."""

    name = "subscription_state"

    @property
    def states(self) -> KeyedTable:
        columns = {
            "merchant_id": "bigint",
            "plan_state": "string",
            "state_ts": "timestamp_ntz",
            "plan_tier": "string",
            "monthly_price": "double",
            "first_upgrade_ts": "timestamp_ntz",
            "first_cancel_ts": "timestamp_ntz",
        }
        return KeyedTable(self.spark, f"{self.folder}/states", columns, ["merchant_id"])

    def source(self) -> DataFrame:
        return get_current_states(
            clean_subscription_events(self._stream(SUBSCRIPTION_EVENTS))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch even on replay: the state store only advances when it is evaluated.
        self.states.commit(checkpoint(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.states.read()


class EarlyRiskStream(StreamJob):
    """Maintains the feature table and its scorecard risk from the three fact streams.

    Every feature is a sum, minimum or maximum over facts, or is derived from those, so each
    micro-batch aggregates only its new facts and merges the results into the stored rows. Facts are
    never reprocessed, so a merchant must exist before its facts arrive and its install date must
    not change. The table is sorted by install date because only recently installed merchants'
    features can still change.
    """

    name = "early_risk"
    config = FeatureConfig()

    @property
    def table(self) -> KeyedTable:
        path = f"{self.folder}/features"
        columns = {**FEATURE_COLUMNS, "risk": "double"}
        return KeyedTable(self.spark, path, columns, ["merchant_id"], "install_date")

    def source(self) -> DataFrame:
        records_df = union_all(
            to_records(spec, self._stream(spec)) for spec in FACT_TABLES
        )
        # Spark cannot prune columns through a micro-batch, so null out the widest column here.
        return records_df.withColumn("metadata", lit(None).cast("string"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        prediction_df = features.build_prediction_frame(
            self.inputs.merchants, self.config
        )
        if batch_id > 0:
            prediction_df = checkpoint(
                find_affected_assessments(prediction_df, batch_df)
            )
        billing_df = clean_subscription_events(
            from_records(SUBSCRIPTION_EVENTS, batch_df)
        )
        window_days = self.config.window_days
        events_df = features.select_feature_events(
            prediction_df, from_records(APP_EVENTS, batch_df), window_days
        )
        batch_features_df = features.join_features(
            features.with_labels(prediction_df, billing_df),
            features.compute_windowed_usage(
                self._counted_events.append_new(events_df.distinct(), batch_id)
            ),
            features.compute_windowed_revenue(
                prediction_df, from_records(SALES, batch_df), window_days
            ),
            self.config.pro_price,
        )
        self.table.merge(self._scored(batch_features_df), batch_id, self._changed)

    def result(self) -> DataFrame:
        """Return the scored features, using empty fact tables until the first fact file arrives."""
        if self.table.next_batch() > 0:
            return self.table.read()
        empty_facts = {
            spec: create_small_df(self.spark, [], spec.schema) for spec in FACT_TABLES
        }
        tables = TableSet({MERCHANTS: self.inputs.merchants, **empty_facts})
        return self._scored(features.build_health_features(tables, self.config))

    @property
    def _counted_events(self) -> AppendTable:
        return self._event_ledger(prediction_ts="timestamp_ntz", in_window="boolean")

    def _changed(self, batch_features_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        """Merge the batch's features into the stored rows and return only new or changed rows."""
        agg_funcs = {
            **dict.fromkeys(("is_pro_by_pred", LABEL), F.max),
            **dict.fromkeys((*features.COUNT_FEATURES, "recovered_sales_30d"), F.sum),
            "days_since_last_dashboard": F.min,
        }
        totals_df = (
            batch_features_df.unionByName(stored_df)
            .groupBy("merchant_id")
            .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        )
        merged_df = batch_features_df.drop(*agg_funcs).join(totals_df, "merchant_id")
        return self._scored(
            features.with_ratios(merged_df, self.config.pro_price)
        ).subtract(stored_df)

    def _scored(self, df: DataFrame) -> DataFrame:
        return df.select(
            *FEATURE_COLUMNS, early_risk(self.config.window_days).alias("risk")
        )


class DashboardInactivityStream(StreamJob):
    """Tracks periods of two weeks or more in which a merchant did not view the dashboard.

    Each stored row is an episode of regular views plus the inactivity gap that follows it. A
    merchant's last gap is still open, so it is measured against the latest event time when the
    table is read, and no rows need rewriting as time advances.

    Rows are partitioned by the date the gap ended, which is null while it is open. An on-time view
    affects only an open gap. Closed gaps are read only for late views that precede a merchant's
    last episode, and only for the dates between those views and that episode.
    """

    name = "dashboard_silence"
    silence_days = 14

    @property
    def spells(self) -> KeyedTable:
        key = {
            "merchant_id": "bigint",
            "first_ts": "timestamp_ntz",
            "next_view_ts": "timestamp_ntz",
        }
        columns = key | {"last_ts": "timestamp_ntz"}
        return KeyedTable(
            self.spark, f"{self.folder}/spells", columns, [*key], "next_view_ts"
        )

    @property
    def clock(self) -> AppendTable:
        """The latest event time of each micro-batch."""
        return AppendTable(
            self.spark, f"{self.folder}/clock", {"now": "timestamp_ntz"}, ["now"]
        )

    def source(self) -> DataFrame:
        return self._event_stream()

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        views_df = events_to_episodes(
            filter_timestamped_events(batch_df, DASHBOARD_VIEW)
        )
        stored_df = (
            self._spells_from(views_df, batch_id)
            if batch_id > 0
            else self.spells.read(before=0)
        )
        episodes_df = merge_episodes(
            views_df.unionByName(stored_df.drop("next_view_ts")),
            self.silence_days * SECONDS_PER_DAY - 1,
        )
        # Episodes are at least two weeks apart, which bounds each merchant's window partition.
        next_view_ts = lead("first_ts").over(
            Window.partitionBy("merchant_id").orderBy("first_ts")
        )
        episodes_df = episodes_df.withColumn("next_view_ts", next_view_ts)
        run_concurrently(
            self.spark,
            lambda: self.spells.replace(stored_df, episodes_df, batch_id),
            lambda: self.clock.commit(
                batch_df.agg(F.max("event_timestamp").alias("now")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        max_event_ts = self.clock.read().agg(F.max("now")).scalar()
        inactive_days = full_days_between(
            col("last_ts"), coalesce("next_view_ts", max_event_ts)
        )
        return (
            self.spells.read()
            .select(
                "merchant_id",
                "last_ts",
                "next_view_ts",
                inactive_days.alias("silent_days"),
            )
            .where(col("silent_days") >= self.silence_days)
            .withColumnRenamed("last_ts", "last_view_ts")
        )

    def _spells_from(self, views_df: DataFrame, batch_id: int) -> DataFrame:
        """Read each merchant's stored rows, starting at the one covering its earliest new view."""
        earliest_views_df = views_df.groupBy("merchant_id").agg(
            F.min("first_ts").alias("earliest")
        )
        null_day_df = create_small_df(self.spark, [(None,)], "day date")
        open_df = checkpoint(
            self.spells.read(batch_id, null_day_df).join(
                earliest_views_df, "merchant_id"
            )
        )
        late_df = open_df.where("earliest < first_ts")
        date_range_df = late_df.selectExpr(
            "sequence(min(date(earliest)), max(date(first_ts))) AS days"
        )
        closed_df = self.spells.read(batch_id, date_range_df.select(explode("days")))
        reopened_df = closed_df.join(
            late_df.select("merchant_id", "earliest"), "merchant_id"
        )
        return open_df.unionByName(reopened_df.where("next_view_ts > earliest")).drop(
            "earliest"
        )
