"""Unsupervised anomaly detection for orders.

Every signal is scored as an approximate absolute z-score (the ``*_surprise`` columns), relative to the
product's other lines or the customer's other orders. These leave-one-out statistics subtract each row's
contribution from per-product or per-customer sums, so a group's rows never need to be collected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starwright.functions.text import all_matching_labels, normalize_text
from starwright.operators.joins import lookup_join
from starwright.operators.rows import distinct_lines
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Location, Warehouse

# Prior standard deviation of each signal within a product or customer. All but the discount rate are on a log scale.
_PRIOR_STDDEV = {"price": 0.3, "quantity": 0.5, "discount": 0.1, "amount": 1.0}

# Weight of the prior, in pseudo-observations.
_PRIOR_WEIGHT = 5

# Deviations up to this value are treated as noise and do not contribute to an order's score.
_DEVIATION_THRESHOLD = 2.0

_LINE_SIGNALS = ("price", "quantity", "discount")
_SIGNALS = (*_LINE_SIGNALS, "amount", "place", "timing")


def flag_unusual_orders(
    spark: SparkSession, location: Location, threshold: float = 3.5
) -> DataFrame:
    """Write staged orders with an ``unusual_score`` of at least ``threshold`` to ``mart_unusual_orders``.

    Price, quantity and discount are compared with the product's baseline; order amount, destination country
    and time of day with the customer's. ``reasons`` lists the anomalous signals.
    With one anomalous signal the score equals its deviation, and each additional one raises the score.
    """
    warehouse = Warehouse.open(spark, location)
    lines = materialize(_extract_features(warehouse.read("stg_orders")))
    orders = materialize(
        _with_deviations(lines, "product_card_id", _LINE_SIGNALS)
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date_dateorders").alias("ordered_at"),
            F.count("*").alias("lines"),
            _log_magnitude("sum(sales)").alias("amount"),
            F.min("place").alias("place"),
            F.expr("hour(min(order_date_dateorders)) div 6 AS timing"),
            *(
                F.max(f"{signal}_surprise").alias(f"{signal}_surprise")
                for signal in _LINE_SIGNALS
            ),
        )
    )
    scored = _with_deviations(orders, "customer_id", ["amount"])
    for feature in ("place", "timing"):
        scored = lookup_join(
            scored,
            _compute_rarity_scores(orders, feature),
            ["customer_id", feature],
            "left",
            profile=orders,
        )

    deviations = {
        signal: F.expr(f"round(coalesce({signal}_surprise, 0), 2)")
        for signal in _SIGNALS
    }
    excess = sum(
        F.greatest(deviation**2 - _DEVIATION_THRESHOLD**2, F.lit(0))
        for deviation in deviations.values()
    )
    score = F.round(F.sqrt(_DEVIATION_THRESHOLD**2 + excess), 2)
    anomalies = scored.filter(score >= threshold).select(
        "order_id",
        "customer_id",
        "ordered_at",
        "lines",
        score.alias("unusual_score"),
        all_matching_labels(
            {
                signal: deviation > _DEVIATION_THRESHOLD
                for signal, deviation in deviations.items()
            }
        ).alias("reasons"),
        *(
            deviation.alias(f"{signal}_surprise")
            for signal, deviation in deviations.items()
        ),
    )
    return warehouse.replace("mart_unusual_orders", anomalies)


def _clamp_sql(expression: str) -> str:
    """Return SQL that clamps an expression so its squares and sums cannot overflow. NaN becomes null."""
    return f"CASE WHEN NOT isnan({expression}) THEN signum({expression}) * least(abs(double({expression})), 1e15) END"


def _log_magnitude(expression: str) -> Column:
    return F.expr(f"log1p(abs({_clamp_sql(expression)}))")


def _extract_features(lines: DataFrame) -> DataFrame:
    country = normalize_text("order_country")
    return distinct_lines(
        lines.filter("order_id IS NOT NULL"),
        "order_id",
        "customer_id",
        "product_card_id",
        "order_date_dateorders",
        F.when(country.isNotNull(), F.xxhash64(country)).alias("place"),
        F.expr(f"{_clamp_sql('sales')} AS sales"),
        _log_magnitude("order_item_product_price").alias("price"),
        _log_magnitude("order_item_quantity").alias("quantity"),
        F.expr(f"tanh({_clamp_sql('order_item_discount_rate')}) AS discount"),
    )


def _with_deviations(df: DataFrame, key: str, signals: Sequence[str]) -> DataFrame:
    """Add each signal's absolute leave-one-out z-score within its ``key`` group; null if there are no other rows."""
    group_stats = (
        df.filter(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(
            *(
                F.expr(
                    f"struct(count({signal}) AS n, sum({signal}) AS total, sum({signal} * {signal}) AS squares) AS {signal}s"
                )
                for signal in signals
            )
        )
    )
    return lookup_join(df, group_stats, key, "left").withColumns(
        {f"{signal}_surprise": _deviation(signal) for signal in signals}
    )


def _deviation(signal: str) -> Column:
    peer_count = f"nullif({signal}s.n - 1, 0)"
    mean = f"(({signal}s.total - {signal}) / {peer_count})"
    sum_of_squares = f"greatest({signal}s.squares - {signal} * {signal} - {peer_count} * {mean} * {mean}, 0)"
    prior_variance = _PRIOR_STDDEV[signal] ** 2
    variance = f"greatest(({sum_of_squares} + {_PRIOR_WEIGHT * prior_variance}) / ({peer_count} - 1 + {_PRIOR_WEIGHT}), {prior_variance / 4})"
    return F.expr(f"abs({signal} - {mean}) / sqrt({variance} * (1 + 1 / {peer_count}))")


def _compute_rarity_scores(orders: DataFrame, feature: str) -> DataFrame:
    """Score how rare each value of a categorical feature is for each customer, as a roughly equivalent z-score."""
    counts = (
        orders.dropna(subset=["customer_id", feature])
        .groupBy("customer_id", feature)
        .count()
    )
    max_count = F.max("count").over(Window.partitionBy("customer_id"))
    # Subtract 0.5 from the counts to account for the order being scored.
    odds = (F.col("count") - 0.5) / (max_count - 0.5)
    return counts.select(
        "customer_id",
        feature,
        F.sqrt(F.abs(2 * F.log(odds))).alias(f"{feature}_surprise"),
    )
