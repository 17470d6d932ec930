"""Recovered sales aggregates and subscription ROI."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    expr,
    least,
    lit,
    percentile_approx,
    to_date,
)

from holdfast.config import AS_OF, BILLING_CYCLE_DAYS, PRO_PRICE
from holdfast.functions.health import SEASONAL_FACTORS, seasonal_factor
from holdfast.functions.timestamps import month_start
from holdfast.operators.skew import lookup_join


def aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    """Sum sales into a daily ``amount``, limiting each merchant to one row per date."""
    return sales.groupBy("merchant_id", "event_date").agg(
        F.sum("recovered_sales_nzd").alias("amount")
    )


def compute_horizon_roi(
    merchants: DataFrame,
    sales: DataFrame,
    horizon_days: int = 90,
    cycles: int = 3,
    price: float = PRO_PRICE,
) -> DataFrame:
    """Compute each merchant's sales and ROI over the first ``horizon_days`` days from install.

    ROI is recovered sales divided by the cost of ``cycles`` billing cycles.
    """
    installs = merchants.select("merchant_id", "install_date")
    totals = (
        lookup_join(sales, installs, "merchant_id", spread_by="id")
        .where(datediff("event_date", "install_date").between(0, horizon_days - 1))
        .groupBy("merchant_id")
        .agg(F.sum("recovered_sales_nzd").alias("recovered_sales"))
    )
    cost = cycles * price
    roi = col("recovered_sales") / cost if cost > 0 else lit(0.0)
    all_merchants = merchants.select("merchant_id").join(totals, "merchant_id", "left")
    return all_merchants.fillna(0).withColumn("roi", roi)


def seasonal_adjust(
    sales: DataFrame, factors: Mapping[int, float] = SEASONAL_FACTORS
) -> DataFrame:
    """Divide sales by the seasonal factor for their month."""
    return (
        sales.withColumn("factor", seasonal_factor("event_date", factors))
        .withColumn("adjusted_sales", expr("recovered_sales_nzd / factor"))
        .drop("recovered_sales_nzd")
    )


def billing_cycle_roi(
    periods: DataFrame, sales: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Compute ROI for each complete billing cycle, and the streak of unprofitable cycles."""
    paid_days = datediff(least(to_date("end_ts"), lit(as_of)), to_date("start_ts"))
    offset_days = (col("cycle_no") - 1) * BILLING_CYCLE_DAYS
    cycles = (
        periods.withColumn("n_cycles", (paid_days / BILLING_CYCLE_DAYS).cast("int"))
        .where("n_cycles > 0")
        .withColumn("cycle_no", expr("explode(sequence(1, n_cycles))"))
        .select(
            "merchant_id",
            date_add(to_date("start_ts"), offset_days).alias("event_date"),
            "period_no",
            "cycle_no",
            "monthly_price",
        )
        .selectExpr(
            "merchant_id",
            "event_date",
            "struct(event_date AS cycle_start, period_no, cycle_no, monthly_price) AS cycle",
        )
    )

    # As-of join: cycles never overlap, so a day's sales can only belong to the most recently
    # started cycle. Each merchant's window partition has at most two rows per date.
    latest_cycle = F.max("cycle").over(
        Window.partitionBy("merchant_id").orderBy("event_date")
    )
    totals = (
        aggregate_daily_sales(sales)
        .unionByName(cycles, allowMissingColumns=True)
        .withColumn("cycle", latest_cycle)
        .select("merchant_id", "event_date", "amount", "cycle.*")
        .where(datediff("event_date", "cycle_start") < BILLING_CYCLE_DAYS)
        .groupBy("merchant_id", "period_no", "cycle_no", "cycle_start", "monthly_price")
        .agg(expr("round(coalesce(sum(amount), 0), 2) AS recovered_sales"))
    )
    period_window = Window.partitionBy("merchant_id", "period_no").orderBy("cycle_no")
    last_profitable_cycle = F.max(
        expr("if(recovered_sales < monthly_price, 0, cycle_no)")
    ).over(period_window)
    return totals.withColumns(
        {
            "roi": expr("if(monthly_price > 0, recovered_sales / monthly_price, NULL)"),
            "losing_streak": col("cycle_no") - last_profitable_cycle,
        }
    ).drop("monthly_price")


def compute_sales_benchmarks(
    merchants: DataFrame, sales: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Approximate daily sales quantiles by industry and month, with rank error ``1 / accuracy``."""
    percents = (10, 50, 90, 99)
    quantiles = percentile_approx(
        F.round("amount", 2), [p / 100 for p in percents], accuracy
    )
    return (
        aggregate_daily_sales(sales)
        .join(merchants, "merchant_id")
        .groupBy("industry", month_start("event_date").alias("month_start"))
        .agg(
            count("*").alias("n"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )
