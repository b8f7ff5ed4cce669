"""Load the CSV extract into the staging table."""

from pyspark.sql import DataFrame, SparkSession

from starwright import schemas
from starwright.errors import IntegrityError, WarehouseError
from starwright.session import concurrently
from starwright.sources import files, scratch
from starwright.sources.extract import REJECTED_RECORD_COLUMNS, Extract, find_extract
from starwright.sources.landing import Landing, land_extract
from starwright.sources.snapshot import Snapshot
from starwright.sources.warehouse import Location, Warehouse


def load_staging(
    spark: SparkSession, location: Location, source: str | None = None
) -> DataFrame:
    """Overwrite ``stg_orders`` with the typed records of a Latin-1 CSV extract, and return its known columns.

    ``source`` is a CSV file, folder or glob. It may also be a folder (``location`` by default) containing the
    ``extract_files`` and ``extract_records`` tables, which are first landed as files. Columns are matched
    by normalized name, unparseable values become null, and malformed records go to ``rejected_records``.
    The product description and image are dropped. Unknown columns are staged as strings, for use in SQL.
    """
    warehouse = Warehouse.open(spark, location)
    warehouse.create_layers()
    with scratch.freed_afterwards(spark):
        if source and not files.exists(spark, f"{source}/extract_files.parquet"):
            extract, quarantined = find_extract(spark, source), []
            if not extract.files:
                raise WarehouseError(f"there is no CSV file at {source}")
        else:
            extract, quarantined = _land_delivery(
                warehouse, Warehouse.open(spark, source or warehouse)
            )
        warehouse.publish(*write_extract(warehouse, extract), *quarantined)
    known_columns = [*schemas.STG_ORDERS, *schemas.OPTIONAL_STAGED_COLUMNS]
    return warehouse.read(warehouse.snapshot("stg_orders").only(known_columns))


def write_extract(warehouse: Warehouse, extract: Extract) -> tuple[Snapshot, Snapshot]:
    """Write the staged and rejected records without publishing, and reconcile their counts with the extract."""
    staged, rejected = warehouse.write_screened(
        "stg_orders", "rejected_records", extract.rows
    )
    if (
        staged_count := warehouse.read(staged).count()
    ) + rejected.rows != extract.records:
        raise IntegrityError(
            f"of {extract.records} records, {staged_count} were staged and {rejected.rows} rejected"
        )
    return staged.only(schemas.STG_ORDERS, extract.extras), rejected.only(
        REJECTED_RECORD_COLUMNS
    )


def write_quarantined_records(warehouse: Warehouse, landing: Landing) -> list[Snapshot]:
    """Write any records that could not be landed as an append to ``rejected_records``."""
    return (
        []
        if landing.held_back is None
        else [warehouse.write("rejected_records", landing.held_back).appended()]
    )


def _land_delivery(
    warehouse: Warehouse, source: Warehouse
) -> tuple[Extract, list[Snapshot]]:
    spark = warehouse.spark
    folder = f"{scratch.new_folder(spark)}/landing"
    landing = land_extract(
        source.read("extract_files"), source.read("extract_records"), folder
    )
    extract, quarantined = concurrently(
        spark,
        lambda: find_extract(spark, landing.folder),
        lambda: write_quarantined_records(warehouse, landing),
    )
    if extract.records != landing.records:
        raise IntegrityError(
            f"of {landing.records} landed records, {extract.records} were read"
        )
    return extract, quarantined
