"""Customer segmentation based on purchase history rather than self-reported attributes."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import TOTAL_TYPE
from starwright.operators.joins import star_join
from starwright.operators.marts import with_date_columns
from starwright.session import concurrently
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Location, Warehouse

_RFM_FEATURES = ("recency_days", "orders", "spend")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3


def cluster_customers(
    spark: SparkSession,
    location: Location,
    as_of: date = date(2017, 1, 1),
    clusters: int = 5,
) -> DataFrame:
    """Cluster customers by recency, frequency and spend (RFM) before ``as_of``, and write ``mart_customer_clusters``.

    K-means runs on the log-transformed, standardized features. ``mart_cluster_centres`` holds each cluster's
    size and centroid, along with the centroid's RFM values in their original units.
    """
    warehouse = Warehouse.open(spark, location)
    facts = with_date_columns(
        warehouse.read("fact_orders").filter(f"date_id < {as_of:%Y%m%d}")
    )
    customers = materialize(
        star_join(
            facts, warehouse.read("dim_customer").select("customer_sk", "customer_id")
        )
        .groupBy("customer_id")
        .agg(
            F.expr(f"datediff(DATE'{as_of}', max(order_day)) AS recency_days"),
            F.count_distinct("order_id").alias("orders"),
            F.expr(f"CAST(greatest(sum(sales), 0) AS {TOTAL_TYPE}) AS spend"),
        )
    )
    features = _standardize_features(customers)
    assignments = warehouse.write(
        "mart_customer_clusters", _assign_clusters(customers, features, clusters)
    )
    centroids = (
        warehouse.read(assignments)
        .groupBy("cluster")
        .agg(
            F.count("*").alias("customers"),
            *(
                F.avg(features[index]).alias(f"centre_{name}")
                for index, name in enumerate(_RFM_FEATURES)
            ),
            *(
                F.expr(f"expm1(avg(log1p({name}))) AS typical_{name}")
                for name in _RFM_FEATURES
            ),
        )
    )
    warehouse.publish(assignments, warehouse.write("mart_cluster_centres", centroids))
    return warehouse.read(assignments)


def _standardize_features(customers: DataFrame) -> Column:
    """Return an array column of log-transformed, standardized RFM features. Constant features are set to 0."""
    stats = customers.selectExpr(
        *(
            f"struct(avg(log1p({name})), stddev_pop(log1p({name})), min({name}) < max({name}))"
            for name in _RFM_FEATURES
        )
    ).first()
    return F.array(
        *(
            (F.log1p(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(
                _RFM_FEATURES, stats, strict=True
            )
        )
    )


def _assign_clusters(
    customers: DataFrame, features: Column, clusters: int
) -> DataFrame:
    if customers.isEmpty():
        return customers.withColumn("cluster", F.lit(0))
    vectorized = customers.withColumn("point", array_to_vector(features))
    k_means = partial(
        KMeans, featuresCol="point", predictionCol="cluster", k=clusters, tol=0.01
    )
    models = concurrently(
        vectorized.sparkSession,
        *(
            partial(k_means(seed=seed).fit, vectorized)
            for seed in range(_NUM_INITIALIZATIONS)
        ),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectorized)
        .drop("point")
    )
