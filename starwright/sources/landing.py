"""Write an extract delivered as tables of raw headers and records to CSV files in a landing folder."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starwright.functions import csv
from starwright.operators.joins import lookup_join
from starwright.sources.files import make_folder

# Each file is written by a single task, so split files into enough parts to use all cores, within these limits.
_MIN_RECORDS_PER_PART = 2_500
_MAX_RECORDS_PER_PART = 250_000

CSV_FOLDER = "is_readable=true"


@dataclass(frozen=True)
class Landing:
    """A landed extract: the CSV ``folder``, its number of ``records``, and any quarantined rejects (``held_back``)."""

    folder: str
    records: int
    held_back: DataFrame | None


def with_header_names(files_df: DataFrame) -> DataFrame:
    """Add ``names``, the normalized column names parsed from each file's raw ``header``."""
    return files_df.withColumn("names", csv.parse_header(csv.decode_record("header")))


def landed_file_id(path_column: str) -> Column:
    """Extract the ``file_id`` from a landed file's path."""
    return F.regexp_extract(
        path_column, r"file_id=(-?[0-9]+)-[0-9]+/[^/]+\z", 1
    ).try_cast("bigint")


def land_extract(
    files_df: DataFrame,
    records_df: DataFrame,
    folder: str,
    records_per_part: int | None = None,
) -> Landing:
    """Write the files byte for byte to the ``CSV_FOLDER`` under ``folder``.

    Empty records and records with an unknown ``file_id`` are skipped. A record with invalid quoting could be read
    back as several records or as part of another. Such records are hex-encoded and quarantined in a separate
    subfolder, as are all records of a file whose header has invalid quoting.
    """
    spark = files_df.sparkSession
    observation = Observation()
    count_exprs = F.expr("count(record_id) AS records"), F.expr(
        "count_if(NOT is_readable) AS held_back"
    )
    lines_df = (
        _split_into_parts(
            files_df, records_df, records_per_part or _choose_part_size(records_df)
        )
        .repartition("file_id")
        .withColumn(
            "is_readable",
            F.col("has_sound_header")
            & csv.has_valid_quoting(csv.decode_record("record")),
        )
        .observe(observation, *count_exprs)
        .sortWithinPartitions("is_readable", "file_id", "record_id")
        .selectExpr(
            "is_readable",
            "file_id",
            "if(is_readable, string(record), hex(record)) AS value",
        )
    )
    lines_df.write.partitionBy("is_readable", "file_id").text(folder)
    make_folder(spark, f"{folder}/{CSV_FOLDER}")

    metrics, quarantined_df = observation.get, None
    if metrics["held_back"]:
        record = csv.decode_record("unhex(value)")
        quarantined_df = spark.read.text(
            f"{folder}/is_readable=false", recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("source_file"),
            record.alias("record"),
            F.when(csv.has_valid_quoting(record), "badly_quoted_header")
            .otherwise("badly_quoted")
            .alias("reject_reason"),
        )
    return Landing(
        f"{folder}/{CSV_FOLDER}",
        metrics["records"] - metrics["held_back"],
        quarantined_df,
    )


def _choose_part_size(records_df: DataFrame) -> int:
    # Aim for two parts per core.
    target_size = records_df.count() // (
        2 * records_df.sparkSession.sparkContext.defaultParallelism
    )
    return min(max(target_size, _MIN_RECORDS_PER_PART), _MAX_RECORDS_PER_PART)


def _split_into_parts(
    files_df: DataFrame, records_df: DataFrame, records_per_part: int
) -> DataFrame:
    """Return the lines of every part, with the part number appended to ``file_id``. Headers have a null ``record_id``."""
    record_counts_df = records_df.groupBy("file_id").count()
    file_parts_df = files_df.join(record_counts_df, "file_id", "left").select(
        "file_id",
        "header",
        csv.has_valid_quoting(csv.decode_record("header"))
        .eqNullSafe(True)
        .alias("has_sound_header"),
        F.expr(f"coalesce(ceil(count / {records_per_part}), 1) AS parts"),
    )
    headers_df = file_parts_df.filter("has_sound_header").selectExpr(
        "has_sound_header",
        "file_id",
        "explode(sequence(0L, parts - 1)) AS part",
        "bigint(NULL) AS record_id",
        # Quote an empty header, or readers would skip it and treat the first record as the header.
        """if(length(header) = 0, binary('""'), header) AS record""",
    )
    data_df = lookup_join(
        records_df.filter("length(record) > 0"),
        file_parts_df.drop("header"),
        "file_id",
        profile=records_df,
    ).selectExpr(
        "has_sound_header",
        "file_id",
        "pmod(xxhash64(record_id), parts) AS part",
        "record_id",
        "record",
    )
    return (
        headers_df.union(data_df)
        .withColumn("file_id", F.concat_ws("-", "file_id", "part"))
        .drop("part")
    )
