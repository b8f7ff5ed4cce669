"""Monthly revenue forecasting by market."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.numbers import TOTAL_TYPE
from starwright.model import HISTORY_START
from starwright.operators.joins import star_join
from starwright.operators.marts import with_date_columns
from starwright.sources.warehouse import Location, Warehouse

_OUTPUT_COLUMNS = ("market", "year", "month", "actual_revenue", "forecast_revenue")


def forecast_monthly_revenue(
    spark: SparkSession,
    location: Location,
    start: date = HISTORY_START,
    cutoff: date = date(2016, 7, 1),
    months_ahead: int = 6,
) -> DataFrame:
    """Forecast revenue from ``cutoff`` onward using history since ``start``, and write ``mart_revenue_forecast``.

    Each forecast is the market's level multiplied by an annual growth trend and a monthly seasonal index. Both are
    pooled across markets, which is more stable than per-market estimates. ``revenue_forecast_error`` compares the
    model's absolute error with that of a baseline that predicts each market's historical mean.
    """
    warehouse = Warehouse.open(spark, location)
    history_months = (cutoff.year - start.year) * 12 + cutoff.month - start.month
    markets = (
        warehouse.read("dim_geography")
        .filter("market IS NOT NULL")
        .select("geography_id", "market")
    )
    sales = star_join(
        with_date_columns(warehouse.read("fact_orders")), markets
    ).selectExpr(
        "market",
        f"(year - {cutoff.year}) * 12 + month - {cutoff.month} AS step",
        "sales",
    )
    forecast_month = f"add_months(DATE'{cutoff}', step)"
    forecast = _forecast(
        _build_monthly_series(sales, history_months, months_ahead), history_months
    ).selectExpr(
        "market",
        f"year({forecast_month}) AS year",
        f"month({forecast_month}) AS month",
        "actual_revenue",
        "forecast_revenue",
        "baseline_revenue",
    )

    snapshot = warehouse.write("mart_revenue_forecast", forecast)
    error_metrics = warehouse.read(snapshot).selectExpr(
        "count(*) AS forecasts",
        "sum(abs(forecast_revenue - actual_revenue)) AS model_error",
        "sum(abs(baseline_revenue - actual_revenue)) AS baseline_error",
    )
    warehouse.publish(
        snapshot.only(_OUTPUT_COLUMNS),
        warehouse.write("revenue_forecast_error", error_metrics),
    )
    return warehouse.read("mart_revenue_forecast")


def _build_monthly_series(
    sales: DataFrame, history_months: int, months_ahead: int
) -> DataFrame:
    """Build a zero-filled series per market with history. ``known`` is null for forecast months (``step`` >= 0)."""
    return (
        sales.filter(F.col("step").between(-history_months, months_ahead - 1))
        .groupBy("market", "step")
        .agg(F.sum("sales").alias("revenue"))
        .groupBy("market")
        .agg(
            F.expr("map_from_entries(collect_list(struct(step, revenue))) AS revenues"),
            F.expr("min(step) AS first"),
        )
        .filter("first < 0")
        .selectExpr(
            "market",
            "revenues",
            f"explode(sequence({-history_months}, {months_ahead - 1})) AS step",
        )
        .selectExpr(
            "market",
            "step",
            f"CAST(coalesce(revenues[step], 0) AS {TOTAL_TYPE}) AS actual_revenue",
        )
        .selectExpr(
            "*",
            "CASE WHEN step < 0 THEN greatest(double(actual_revenue), 0) END AS known",
        )
    )


def _forecast(series: DataFrame, history_months: int) -> DataFrame:
    # Year-over-year growth uses only pairs of historical months that are one year apart.
    current_total = f"sum(known) FILTER (WHERE step >= {12 - history_months})"
    prior_year_total = "sum(known) FILTER (WHERE step < -12)"
    yoy_growth = series.selectExpr(
        f"coalesce(nullif(try_divide({current_total}, {prior_year_total}), 0), 1)"
    ).scalar()
    market_window = Window.partitionBy("market")
    month_window = Window.partitionBy(F.expr("pmod(step, 12)"))
    seasonal_index = F.try_divide(
        F.avg("detrended").over(month_window), F.avg("level").over(month_window)
    )
    return (
        series.withColumn("trend", F.pow(yoy_growth, F.col("step") / 12))
        .withColumn("detrended", F.expr("known / trend"))
        .withColumns(
            {
                "level": F.avg("detrended").over(market_window),
                "baseline_revenue": F.avg("known").over(market_window),
            }
        )
        .withColumn("season", seasonal_index)
        .withColumn("forecast_revenue", F.expr("level * trend * coalesce(season, 1)"))
        .filter("step >= 0")
    )
