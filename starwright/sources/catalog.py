"""Register warehouse tables in Spark's session catalog so that they can be queried with SQL."""

from pyspark.sql import SparkSession

from starwright.errors import ConflictError
from starwright.sources import files, scratch
from starwright.sources.warehouse import LAYERS, Warehouse, qualify_table_name

_DESCRIPTION = "Registered by Starwright"


def register_tables(warehouse: Warehouse) -> None:
    """Let SQL read each table's present state, as in ``warehouse.dim_date`` and as plain ``dim_date``.

    The qualified names are external tables over the published folders, so nothing is copied. They replace earlier
    registrations, but never a table that someone else made.
    """
    spark = warehouse.spark
    for layer in LAYERS:
        # Dropping a database deletes its location, so keep that separate from the table data.
        folder = f"{warehouse.root}/_catalog/{layer}"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION {{folder}}", folder=folder
        )
    for table, snapshot in warehouse.tables.items():
        df = warehouse.read(snapshot.only([*snapshot.columns, *snapshot.extras]))
        df.createOrReplaceTempView(table)
        _unregister(spark, qualify_table_name(table))
        path = files.build_union_glob(snapshot.folders or [scratch.new_folder(spark)])
        spark.catalog.createTable(
            qualify_table_name(table), path, "parquet", df.schema, _DESCRIPTION
        )


def _unregister(spark: SparkSession, name: str) -> None:
    if not spark.catalog.tableExists(name):
        return
    existing_table = spark.catalog.getTable(name)
    if (existing_table.tableType, existing_table.description) != (
        "EXTERNAL",
        _DESCRIPTION,
    ):
        raise ConflictError(f"the catalog already has another table called {name}")
    spark.sql(f"DROP TABLE {name}")
