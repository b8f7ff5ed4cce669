"""Run pipeline stages in sequence with checkpoints, so an interrupted run resumes after the last completed stage.

Each stage writes to a new folder and is complete once a marker file points to that folder. Nothing is overwritten.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starwright.llm.corpus import documents_path
from starwright.sources import files

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """A completed stage's Parquet input path (``read``), output path (``wrote``) and output row count (``rows``)."""

    name: str
    read: str
    wrote: str
    rows: int


def run_stages(
    spark: SparkSession,
    stages: Iterable[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> list[StageResult]:
    """Apply the named stages to the documents in ``corpus_dir``, writing each result under ``output_dir``.

    Completed stages are skipped, so use a new ``output_dir`` after changing documents or settings.
    Raises ``FileExistsError`` if a stage was already completed with a different input path.
    """
    results = []
    input_path = files.qualify_path(spark, documents_path(corpus_dir))
    for name, stage in stages:
        stage_dir = files.qualify_path(spark, f"{output_dir}/{name}")
        marker_path = f"{stage_dir}/finished.json"
        if not files.exists(spark, marker_path):
            attempt_path = f"{stage_dir}/{uuid4().hex}"
            observation = Observation()
            output_df = stage(spark, spark.read.parquet(input_path), corpus_dir)
            output_df.observe(observation, F.count("*").alias("rows")).write.parquet(
                attempt_path
            )
            result = StageResult(
                name, input_path, attempt_path, observation.get["rows"]
            )
            files.create_text(spark, marker_path, json.dumps(asdict(result)))

        result = StageResult(**json.loads(files.read_text(spark, marker_path)))
        if result.read != input_path:
            raise FileExistsError(
                f"{stage_dir} holds the result for {result.read}, not for {input_path}."
            )
        results.append(result)
        input_path = result.wrote
    return results
