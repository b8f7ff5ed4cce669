"""Logistic regression training, persistence and scoring for the late-delivery and fraud models."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from starwright.errors import NotBuiltError
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Warehouse

# Models train on orders placed before this date and score the rest.
DEFAULT_CUTOFF = date(2018, 3, 1)

# Feature hashing bounds the model size and handles values not seen in training.
_NUM_HASHED_FEATURES = 2**13

# L2 regularization strength, in pseudo-examples. Its effect shrinks as the training set grows.
_PRIOR_STRENGTH = 3.0


def aggregate_examples(examples: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count examples by ``label`` and ``columns``, materializing the result so training never rescans the source."""
    return materialize(examples.groupBy("label", *columns).count())


def train(
    warehouse: Warehouse, model_name: str, examples: DataFrame, features: Sequence[str]
) -> None:
    """Fit a binary classifier for ``label`` on the output of ``aggregate_examples``, and save it as ``model_name``.

    String features are treated as categorical, and numeric features are used as is. A pseudo-example with
    weight 0.5 is added for each class, so a model can be fitted even on empty input.
    """
    pseudo_examples = warehouse.spark.range(2, numPartitions=1).selectExpr(
        "id AS label", "0.5D AS count"
    )
    training_data = examples.unionByName(pseudo_examples, allowMissingColumns=True)
    estimator = LogisticRegression(
        weightCol="count",
        family="binomial",
        regParam=_PRIOR_STRENGTH / training_data.groupBy().sum("count").first()[0],
        standardization=False,
        maxIter=20,
    )
    model_path = warehouse.new_side_folder("models")
    estimator.fit(_hash_features(training_data, features)).save(model_path)
    warehouse.publish(progress={f"model:{model_name}": model_path})


def with_probability(
    warehouse: Warehouse, model_name: str, df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the latest model saved as ``model_name``."""
    if f"model:{model_name}" not in warehouse.progress:
        raise NotBuiltError(f"no {model_name} model has been trained yet")
    scored = LogisticRegressionModel.load(
        warehouse.progress[f"model:{model_name}"]
    ).transform(_hash_features(df, features))
    return scored.select(
        *df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _hash_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(df)
