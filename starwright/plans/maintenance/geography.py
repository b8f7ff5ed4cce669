"""SCD Type 1 maintenance of the geography dimension: add members, merge spelling variants and apply renames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.text import normalize_words
from starwright.model import GEOGRAPHY
from starwright.operators.graphs import resolve_chains
from starwright.operators.joins import lookup_join, star_join
from starwright.operators.rows import get_latest_per_key
from starwright.plans.loading.dimensions import (
    extend_dimension,
    get_max_issued_key,
    write_dimension,
)
from starwright.session import concurrently
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Location, Warehouse


def extend_dim_geography(spark: SparkSession, location: Location) -> DataFrame:
    """Append staged destinations missing from ``dim_geography``, leaving existing rows and keys unchanged.

    Returns the full dimension with an ``is_new`` flag.
    """
    warehouse = Warehouse.open(spark, location)
    max_key = get_max_issued_key(warehouse, GEOGRAPHY)
    warehouse.publish(
        extend_dimension(warehouse, GEOGRAPHY, warehouse.read("stg_orders"), max_key)
    )
    return warehouse.read("dim_geography").withColumn(
        "is_new", F.col("geography_id") > max_key
    )


def merge_geography_spellings(spark: SparkSession, location: Location) -> DataFrame:
    """Deduplicate geography members that differ only in case or spacing, and rekey their facts to the survivor.

    The survivor is the member with the most fact rows, with ties broken by lowest id. Returns the merged
    members, which are also written to ``merged_geography_members``.
    """
    warehouse = Warehouse.open(spark, location)
    members = warehouse.read("dim_geography")
    facts = warehouse.read("fact_orders")
    normalized = materialize(
        members.join(facts.groupBy("geography_id").count(), "geography_id", "left")
        .withColumns(
            {name: normalize_words(name) for name in schemas.PLACE_NAME_COLUMNS}
        )
        .withColumn("fact_rows", F.expr("coalesce(count, 0)"))
    )
    most_referenced_id = F.expr(
        "min_by(geography_id, struct(-fact_rows, geography_id))"
    )
    survivors = (
        normalized.groupBy(*schemas.GEOGRAPHY_COLUMNS)
        .agg(most_referenced_id.alias("survivor_id"), F.count("*").alias("twins"))
        .filter("twins > 1")
    )
    duplicates = lookup_join(
        normalized,
        survivors,
        schemas.GEOGRAPHY_COLUMNS,
        null_safe=True,
        where="geography_id != survivor_id",
    )
    merge_snapshot = warehouse.write(
        "merged_geography_members",
        duplicates.select("geography_id", "survivor_id", "fact_rows"),
    )

    merged_members = warehouse.read(merge_snapshot)
    remaining_members = members.join(merged_members, "geography_id", "left_anti")
    affected, unaffected = warehouse.split_by_keys(
        "fact_orders", merged_members.select("geography_id")
    )
    rekeyed = (
        lookup_join(
            warehouse.read(affected),
            merged_members.drop("fact_rows"),
            "geography_id",
            "left",
        )
        .withColumn("geography_id", F.coalesce("survivor_id", "geography_id"))
        .drop("survivor_id")
    )
    warehouse.publish(
        merge_snapshot,
        *concurrently(
            spark,
            lambda: write_dimension(
                warehouse,
                GEOGRAPHY,
                remaining_members,
                get_max_issued_key(warehouse, GEOGRAPHY),
            ),
            lambda: unaffected.plus(warehouse.write("fact_orders", rekeyed)),
        ),
    )
    return merged_members


def overwrite_geography_names(spark: SparkSession, location: Location) -> DataFrame:
    """Apply ``geography_renames`` to ``dim_geography`` in place, so historical and current facts show the final names.

    The latest rename of each name is used, and rename chains can be any length. Names whose chain leads into a
    cycle are left unchanged and listed in ``endless_renames``. Returns the dimension with a ``changed`` flag.
    """
    warehouse = Warehouse.open(spark, location)
    renames = (
        warehouse.read("geography_renames")
        .filter(F.col("field_name").isin(*schemas.PLACE_NAME_COLUMNS))
        .dropna()
    )
    latest_renames = get_latest_per_key(
        renames, ["field_name", "old_name"], ["issued_on", "rename_id"]
    )
    chains = resolve_chains(
        latest_renames.selectExpr(
            "field_name", "old_name AS name", "new_name AS target"
        ),
        ["field_name"],
    )

    final_names = (
        chains.filter(f"ends AND field_name = '{field}'").selectExpr(
            f"name AS {field}", f"target AS new_{field}"
        )
        for field in schemas.PLACE_NAME_COLUMNS
    )
    renamed = star_join(
        warehouse.read("dim_geography"), *final_names, how="left"
    ).selectExpr(
        "geography_id",
        *(
            f"coalesce(new_{field}, {field}) AS {field}"
            for field in schemas.PLACE_NAME_COLUMNS
        ),
        "latitude",
        "longitude",
        f"coalesce({', '.join(f'new_{field}' for field in schemas.PLACE_NAME_COLUMNS)}) IS NOT NULL AS changed",
    )
    members, cyclic_renames = concurrently(
        spark,
        lambda: write_dimension(
            warehouse, GEOGRAPHY, renamed, get_max_issued_key(warehouse, GEOGRAPHY)
        ),
        lambda: warehouse.write(
            "endless_renames", chains.filter("NOT ends").select("field_name", "name")
        ),
    )
    warehouse.publish(members.only(schemas.DIM_GEOGRAPHY), cyclic_renames)
    return warehouse.read(members)
