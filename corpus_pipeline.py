"""Turn raw documents into training sequences: language filtering, exact and near deduplication, mixing and packing.

Each stage consumes the output of the previous one, and all but the last preserve the input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from starwright.llm.exact_dedup import drop_exact_duplicates
from starwright.llm.language import filter_by_language, train_language_model
from starwright.llm.queries import (
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    build_production_mixture,
    pack_production_documents,
)
from starwright.llm.simhash import drop_near_duplicates
from starwright.llm.stages import run_stages
from starwright.session import build_session
from starwright.sources import scratch


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled rows and drop texts with no letters or no confident match.

    Unlabelled rows are classified like any other. If no row is labelled, there are no known languages and all
    rows are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows with identical text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Documents stay whole, keep their ids and appear at most twice."""
    return build_production_mixture(docs).documents()


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments and pack them into sequences that each match the mixture's source proportions."""
    return pack_production_documents(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_copies),
    ("simhash_dedup", remove_near_copies),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage in the shared scratch folder."""
    return spark.read.parquet(
        run_stages(spark, STAGES, sf_dir, scratch.new_folder(spark))[-1].wrote
    )


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline into a persistent folder and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder for the results; give it again to go on after a stop"
    )
    args = parser.parse_args(argv)
    for stage in run_stages(build_session(), STAGES, args.corpus, args.output):
        print(f"{stage.name}: {stage.rows} rows in {stage.wrote}")


if __name__ == "__main__":
    main()
