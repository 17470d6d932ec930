"""Jobs that measure and forecast recovered sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from holdfast.config import AS_OF
from holdfast.models import seasonality
from holdfast.models.forecast import ForecastConfig, forecast_next_cycle
from holdfast.operators import revenue
from holdfast.plans.inputs import JobInputs


def horizon_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's ROI: sales in its first 90 days against three months of Pro fees."""
    inputs = JobInputs(spark, data_dir)
    return revenue.compute_horizon_roi(inputs.merchants, inputs.sales)


def billing_cycle_roi(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Check whether sales covered the price in each billing cycle and count consecutive shortfalls."""
    inputs = JobInputs(spark, data_dir)
    return revenue.billing_cycle_roi(inputs.periods(), inputs.sales, as_of)


def seasonal_adjust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide sales by the fixed seasonal factors to make months comparable."""
    return revenue.seasonal_adjust(JobInputs(spark, data_dir).sales)


def fit_seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly seasonal factors from sales data to validate the fixed factors."""
    return seasonality.fit_seasonal_factors(JobInputs(spark, data_dir).sales)


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily sales quantiles as benchmarks per industry and month."""
    inputs = JobInputs(spark, data_dir)
    return revenue.compute_sales_benchmarks(inputs.merchants, inputs.sales)


def recovered_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    forecast: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Forecast each paying merchant's next-cycle sales and flag forecasts below the plan price."""
    inputs = JobInputs(spark, data_dir)
    return forecast_next_cycle(
        inputs.merchants, inputs.periods(), inputs.sales, as_of, forecast
    )
