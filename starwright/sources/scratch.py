"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwright.session import is_local
from starwright.sources import files

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return checkpoint_dir or tempfile.gettempdir()


def new_folder(spark: SparkSession) -> str:
    """An empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return files.make_temporary_folder(spark, _get_shared_folder(spark))


@contextmanager
def freed_afterwards(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context when the context exits, rather than when the application does."""
    with files.temporary_folder(spark, _get_shared_folder(spark)) as folder:
        token = _scoped_scratch_folder.set(folder)
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet and read it back, which truncates its lineage and provides size statistics."""
    spark = df.sparkSession
    path = f"{_scoped_scratch_folder.get() or new_folder(spark)}/{uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_counts(df: DataFrame, *conditions: str) -> tuple:
    """Return the materialized DataFrame followed by a row count per SQL condition, or the total if none are given."""
    observation, conditions = Observation(), conditions or ("true",)
    count_exprs = (
        F.expr(f"count_if({condition}) AS count_{index}")
        for index, condition in enumerate(conditions)
    )
    materialized_df = materialize(df.observe(observation, *count_exprs))
    return materialized_df, *(
        observation.get[f"count_{index}"] for index in range(len(conditions))
    )
