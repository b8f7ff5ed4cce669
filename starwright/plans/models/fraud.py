"""Order scoring for fraud review."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import MONEY_TYPE, overflows
from starwright.functions.text import normalize_text
from starwright.model import IS_SUSPECTED
from starwright.plans.models import classifier
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Location, Warehouse

_MODEL_NAME = "suspected_fraud"
_FEATURES = ("payment", "mode", "region", "part_of_day", "log_sales")


def score_suspected_fraud(
    spark: SparkSession,
    location: Location,
    cutoff: date = classifier.DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Predict the suspected-fraud probability of each order from ``cutoff`` onward, and write ``mart_fraud_scores``.

    The model trains on earlier orders using only features available at order time: payment type, shipping mode,
    destination, time of day and amount. The model is saved, and is reused when ``train`` is false.
    ``fraud_score_quality`` reports the ROC AUC on the scored orders.
    """
    warehouse = Warehouse.open(spark, location)
    orders = materialize(_extract_features(warehouse.read("stg_orders")))
    if train:
        training_data = orders.filter(F.col("order_day") < cutoff).selectExpr(
            "*", "int(is_suspected) AS label"
        )
        classifier.train(
            warehouse,
            _MODEL_NAME,
            classifier.aggregate_examples(training_data, _FEATURES),
            _FEATURES,
        )

    scored = classifier.with_probability(
        warehouse, _MODEL_NAME, orders.filter(F.col("order_day") >= cutoff), _FEATURES
    )
    scores = scored.selectExpr("order_id", "is_suspected", "probability AS fraud_score")
    snapshot = warehouse.write("mart_fraud_scores", scores)
    warehouse.publish(
        snapshot,
        warehouse.write(
            "fraud_score_quality", _compute_roc_auc(warehouse.read(snapshot))
        ),
    )
    return warehouse.read(snapshot)


def _extract_features(lines: DataFrame) -> DataFrame:
    """Return one row per dated order. ``log_sales`` is the log of its largest valid line amount, in steps of 0.25.

    Duplicate lines do not affect these aggregates, so deduplication is skipped to avoid an extra shuffle.
    """
    categorical_columns = {
        "payment": "type",
        "mode": "shipping_mode",
        "region": "order_region",
    }
    max_line_amount = (
        f"max(abs(sales)) FILTER (WHERE NOT {overflows('sales', MONEY_TYPE)})"
    )
    orders = (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.min("order_date_dateorders").alias("ordered_at"),
            F.expr(f"max({IS_SUSPECTED}) AS is_suspected"),
            F.expr(f"rint(log1p(coalesce({max_line_amount}, 0)) * 4) / 4 AS log_sales"),
            *(
                F.max(normalize_text(source_column)).alias(feature)
                for feature, source_column in categorical_columns.items()
            ),
        )
    )
    return orders.filter("ordered_at IS NOT NULL").selectExpr(
        "*",
        "date(ordered_at) AS order_day",
        "string(hour(ordered_at) div 6) AS part_of_day",
    )


def _compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Compute the area under the ROC curve from at most 100,001 score bins, which keeps the global sort small."""
    bins = scores.groupBy(F.expr("rint(fraud_score * 1e5) AS step")).agg(
        F.expr("count_if(is_suspected) AS suspected"),
        F.expr("count_if(NOT is_suspected) AS others"),
    )
    return bins.withColumn(
        "outscored", F.expr("sum(others) OVER (ORDER BY step) - others / 2")
    ).selectExpr(
        "coalesce(sum(suspected + others), 0) AS held_out_orders",
        "coalesce(sum(suspected), 0) AS suspected_orders",
        "try_divide(sum(suspected * outscored), double(sum(suspected)) * sum(others)) AS area_under_roc",
    )
