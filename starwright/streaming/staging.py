"""Stage CSV files as they land. A single text stream handles all files, regardless of headers and line endings."""

from dataclasses import replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.operators.joins import lookup_join
from starwright.plans.loading.staging import write_extract, write_quarantined_records
from starwright.sources.extract import read_extract
from starwright.sources.landing import CSV_FOLDER, land_extract, landed_file_id
from starwright.sources.records import (
    TEXT_OPTIONS,
    select_raw_lines,
    with_line_positions,
)
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse
from starwright.streaming.runner import (
    FILES_PER_BATCH,
    Stream,
    run_available_now,
    create_file_reader,
)

_LANDED_FILES: schemas.Columns = {"file_id": "bigint", "landing": "string"}
_LINE_SOURCES = {"source_file": "string", "order_date_dateorders": "timestamp_ntz"}


def stream_load_staging(
    spark: SparkSession,
    location: Location,
    source: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append each new CSV file to ``stg_orders`` exactly once, cast, validated and counted as in ``load_staging``.

    If ``source`` is not given, new files from ``extract_files`` and ``extract_records`` are landed first.
    Returns cumulative statistics per file. Files from ``source`` are identified by a hash of their path.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.declare("staged_line_sources", _LINE_SOURCES)
    reader = create_file_reader(spark, "value string", files_per_batch).options(
        **TEXT_OPTIONS
    )
    raw_lines = select_raw_lines(reader.text(source or _land_new_files(warehouse)))

    def write_batch(batch: DataFrame) -> list[Snapshot]:
        lines = (
            with_line_positions(batch)
            if source
            else _filter_committed_landings(warehouse, with_line_positions(batch))
        )
        staged, rejected = write_extract(warehouse, read_extract(lines))
        line_sources = replace(
            staged, table="staged_line_sources", columns=_LINE_SOURCES, extras={}
        )
        return [staged.appended(), line_sources.appended(), rejected.appended()]

    run_available_now(
        warehouse,
        Stream("staging" if source else "landed_staging", raw_lines, write_batch),
    )
    return _aggregate_per_file(warehouse.read("staged_line_sources"))


def _land_new_files(warehouse: Warehouse) -> str:
    """Write new extract files to the landing zone and return a glob matching all files landed so far."""
    warehouse.declare("landed_files", _LANDED_FILES)
    new_files = warehouse.read("extract_files").join(
        warehouse.read("landed_files"), "file_id", "left_anti"
    )
    folder = warehouse.new_side_folder("landing")
    landing_id = PurePosixPath(folder).name
    landing = land_extract(new_files, warehouse.read("extract_records"), folder)
    landed_files = warehouse.write(
        "landed_files", new_files.select("file_id", F.lit(landing_id).alias("landing"))
    )
    warehouse.publish(
        landed_files.appended(), *write_quarantined_records(warehouse, landing)
    )
    return f"{folder.removesuffix(landing_id)}*/{CSV_FOLDER}"


def _filter_committed_landings(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Drop lines from landings that an interrupted run never committed, since those files were landed again."""
    landed_lines = lines.withColumn(
        "landing", F.element_at(F.split("source_file", "/"), -4)
    )
    return lookup_join(
        landed_lines,
        warehouse.read("landed_files").select("landing").distinct(),
        "landing",
        "left_semi",
    )


def _aggregate_per_file(line_sources: DataFrame) -> DataFrame:
    path_stats = line_sources.groupBy("source_file").agg(
        F.expr("count(*) AS staged_rows"),
        F.expr("count_if(order_date_dateorders IS NULL) AS undated_rows"),
        F.expr("min(order_date_dateorders) AS first_order_at"),
        F.expr("max(order_date_dateorders) AS last_order_at"),
    )
    # A large file is split across several landed paths, so roll up by file ID.
    return path_stats.groupBy(
        F.coalesce(landed_file_id("source_file"), F.xxhash64("source_file")).alias(
            "file_id"
        )
    ).agg(
        F.sum("staged_rows").alias("staged_rows"),
        F.sum("undated_rows").alias("undated_rows"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
    )
