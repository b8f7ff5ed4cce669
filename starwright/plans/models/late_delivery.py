"""Late-delivery prediction at order time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.dates import order_day
from starwright.functions.text import normalize_text
from starwright.operators.rows import distinct_lines
from starwright.plans.models import classifier
from starwright.sources.warehouse import Location, Warehouse

_MODEL_NAME = "late_delivery"
_OUTPUT_COLUMNS = ("order_item_id", "late_delivery_risk", "late_probability")
_FEATURES = ("mode", "region", "market", "scheduled_days", "weekday", "month")
_IS_LABELLED = "late_delivery_risk IN (0, 1)"


def predict_late_delivery(
    spark: SparkSession,
    location: Location,
    cutoff: date = classifier.DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Predict late-delivery probabilities for lines ordered from ``cutoff`` onward, and write ``mart_late_predictions``.

    The model trains on earlier lines using only features available at order time: shipping service, destination,
    weekday and month. The model is saved, and is reused when ``train`` is false. ``late_prediction_error`` compares
    its Brier score with that of a baseline that predicts each shipping mode's historical late rate.
    """
    warehouse = Warehouse.open(spark, location)
    lines = _extract_features(warehouse.read("stg_orders"))
    labelled = lines.filter(_IS_LABELLED).withColumnRenamed(
        "late_delivery_risk", "label"
    )
    training_data = classifier.aggregate_examples(
        labelled.filter(F.col("order_day") < cutoff), [*_FEATURES, "shipping_mode"]
    )
    if train:
        classifier.train(warehouse, _MODEL_NAME, training_data, _FEATURES)

    scored = classifier.with_probability(
        warehouse, _MODEL_NAME, lines.filter(F.col("order_day") >= cutoff), _FEATURES
    )
    predictions = scored.withColumnRenamed("probability", "late_probability").select(
        *_OUTPUT_COLUMNS, "shipping_mode"
    )
    snapshot = warehouse.write("mart_late_predictions", predictions)
    error_metrics = warehouse.write(
        "late_prediction_error",
        _compute_brier_scores(training_data, warehouse.read(snapshot)),
    )
    warehouse.publish(snapshot.only(_OUTPUT_COLUMNS), error_metrics)
    return warehouse.read("mart_late_predictions")


def _extract_features(lines: DataFrame) -> DataFrame:
    source_columns = (
        "shipping_mode",
        "order_region",
        "market",
        "days_for_shipment_scheduled",
        "late_delivery_risk",
    )
    return distinct_lines(
        lines, order_day().alias("order_day"), *source_columns
    ).withColumns(
        {
            "mode": normalize_text("shipping_mode"),
            "region": normalize_text("order_region"),
            "market": normalize_text("market"),
            "scheduled_days": F.expr("string(days_for_shipment_scheduled)"),
            "weekday": F.expr("string(dayofweek(order_day))"),
            "month": F.expr("string(month(order_day))"),
        }
    )


def _compute_brier_scores(
    training_data: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute the Brier score (mean squared error) of the model and the baseline on labelled predictions."""
    outcomes = training_data.unionByName(
        predictions.filter(_IS_LABELLED), allowMissingColumns=True
    )
    stats_by_mode = outcomes.groupBy("shipping_mode").agg(
        F.expr("sum(count) AS past_lines"),
        F.expr("sum(count * label) AS past_late"),
        F.expr("count(late_delivery_risk) AS lines"),
        F.expr("sum(late_delivery_risk) AS late"),
        F.expr("sum(pow(late_probability - late_delivery_risk, 2)) AS model_error"),
    )
    overall_rate = "try_divide(sum(past_late) OVER (), sum(past_lines) OVER ())"
    baseline_rate = f"coalesce(nvl2(shipping_mode, try_divide(past_late, past_lines), NULL), {overall_rate})"
    return stats_by_mode.withColumn("rate", F.expr(baseline_rate)).selectExpr(
        "coalesce(sum(lines), 0) AS held_out_lines",
        "try_divide(sum(model_error), sum(lines)) AS model_error",
        "try_divide(sum(late * pow(1 - rate, 2) + (lines - late) * pow(rate, 2)), sum(lines)) AS baseline_error",
    )
