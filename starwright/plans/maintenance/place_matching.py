"""Fuzzy matching of staged destinations to existing geography members.

Both sides are reduced to *blocking keys*: join keys shared by variants of the same place. Members are aggregated
per key before the join, so each key matches at most one row, however many coordinates a city has.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright import schemas
from starwright.functions.hashes import row_hash_sql
from starwright.functions.text import (
    normalize_alphanumeric,
    normalize_words,
    fix_mojibake,
)
from starwright.model import GEOGRAPHY
from starwright.operators.joins import lookup_join
from starwright.operators.keys import with_surrogate_keys
from starwright.operators.members import find_new_combinations
from starwright.session import concurrently
from starwright.sources.scratch import materialize
from starwright.sources.warehouse import Location, Warehouse

# Grid resolutions in cells per search radius, finest first. Points in adjacent cells count as nearby.
_CELLS_PER_RADIUS = (30, 3, 1)

_EARTH_RADIUS_KM = 6371
_HAS_VALID_COORDINATES = (
    "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)"
)
_BLOCKING_KEY = ("step", "name", "north", "east")


def match_misspelt_places(
    spark: SparkSession, location: Location, reach_degrees: float = 0.003
) -> DataFrame:
    """Propose fuzzy matches for staged destinations that have no exact match in ``dim_geography``.

    A member is a candidate if it has identical coordinates, or if it is nearby and its city name matches.
    Names match if they differ only in case, spacing, accents, mojibake or a single-character typo.
    Without coordinates, the state and country must match instead. Candidates are ranked by finest grid, then
    edit distance, then lowest id; ``alternatives`` counts the other equally good candidates.
    Points within ``reach_degrees`` (about 300 m by default) always count as nearby. Those beyond twice that never do,
    as they are more likely a different address in the same city than a duplicate with shifted coordinates.
    Proposals are written to ``proposed_place_matches`` for manual review; nothing is merged.
    """
    warehouse = Warehouse.open(spark, location)
    geography = warehouse.read("dim_geography")
    columns = GEOGRAPHY.member_columns
    unmatched = with_surrogate_keys(
        find_new_combinations(warehouse.read("stg_orders"), geography, GEOGRAPHY),
        "place",
        columns,
    )
    places, members = concurrently(
        spark,
        lambda: _normalize_places(unmatched),
        lambda: _normalize_places(geography),
    )

    candidates = geography.withColumnsRenamed(
        {name: f"matched_{name}" for name in columns}
    )
    matches = lookup_join(
        materialize(_find_best_matches(places, members, reach_degrees)),
        candidates,
        "geography_id",
    )
    proposals = places.join(matches, "place").select(
        *columns,
        "staged_rows",
        *candidates.columns,
        _describe_differences().alias("differences"),
        _distance_km().alias("distance_km"),
        "alternatives",
    )
    return warehouse.replace("proposed_place_matches", proposals)


def _normalize_places(places: DataFrame) -> DataFrame:
    """Add the normalized city as ``name``, and a hash of the normalized state and country as ``area``."""
    area_columns = [
        normalize_alphanumeric(fix_mojibake(column)).alias(f"bare_{column}")
        for column in ("order_state", "order_country")
    ]
    normalized = places.select(
        "*",
        normalize_alphanumeric(fix_mojibake("order_city")).alias("name"),
        *area_columns,
    )
    area_hash = row_hash_sql(["bare_order_state", "bare_order_country"])
    return materialize(
        normalized.selectExpr(*places.columns, "name", f"{area_hash} AS area")
    )


def _find_best_matches(
    places: DataFrame, members: DataFrame, reach_degrees: float
) -> DataFrame:
    """Return the best match and its ``alternatives`` count for each ``place`` sharing a blocking key with a member."""
    # Each side also includes its rows with a null name, which can match only on exact coordinates.
    spellings = lookup_join(
        places, _find_similar_names(places, members), "name"
    ).withColumn("name", F.col("stored_name"))
    place_variants = spellings.unionByName(
        places.drop("name"), allowMissingColumns=True
    )
    candidates = members.filter("name IS NOT NULL").unionByName(
        members.drop("name"), allowMissingColumns=True
    )

    probes = materialize(
        place_variants.select("place", "name", "edits", "area", "latitude", "longitude")
    )
    candidates_by_key = (
        _explode_blocking_keys(candidates, reach_degrees, around=0, by_area="true")
        .groupBy(*_BLOCKING_KEY)
        .agg(F.min("geography_id").alias("geography_id"), F.count("*").alias("members"))
    )
    return (
        lookup_join(
            _explode_blocking_keys(
                probes, reach_degrees, around=1, by_area=f"NOT {_HAS_VALID_COORDINATES}"
            ),
            candidates_by_key,
            _BLOCKING_KEY,
            null_safe=True,
        )
        .groupBy("place", "step", "edits")
        .agg(
            F.min("geography_id").alias("geography_id"),
            F.expr("sum(members) - 1 AS alternatives"),
        )
        .groupBy("place")
        .agg(
            F.expr(
                "min(struct(step, edits IS NULL, edits, geography_id, alternatives)) AS best"
            )
        )
        .select("place", "best.geography_id", "best.alternatives")
    )


def _find_similar_names(places: DataFrame, members: DataFrame) -> DataFrame:
    """Pair staged and stored names that are equal after deleting at most one character from each (symmetric delete).

    Alphabet size and name length bound the number of names per deletion variant, which limits join fan-out.
    """
    variant_hashes = "transform(sequence(1, length(name) + 1), position -> xxhash64(overlay(name, '', position, 1)))"
    staged_variants, stored_variants = (
        df.select("name")
        .dropna()
        .distinct()
        .selectExpr("name", f"explode(array_distinct({variant_hashes})) AS variant")
        for df in (places, members)
    )
    return (
        staged_variants.join(
            stored_variants.withColumnRenamed("name", "stored_name"), "variant"
        )
        .selectExpr("name", "stored_name", "levenshtein(name, stored_name) AS edits")
        .distinct()
    )


def _explode_blocking_keys(
    df: DataFrame, reach_degrees: float, around: int, by_area: str
) -> DataFrame:
    """Explode each row into one row per blocking key. A lower ``step`` means a closer match.

    Step 0 is the exact coordinates. Each grid then adds a step covering the point's cell and ``around`` cells in
    each direction. The last step is the state and country, for rows that satisfy the ``by_area`` predicate.
    """
    geocoded = df.filter(_HAS_VALID_COORDINATES)
    num_grids = len(_CELLS_PER_RADIUS)
    points = geocoded.selectExpr(
        "*", "0 AS step", "xxhash64(latitude) AS north", "xxhash64(longitude) AS east"
    )
    cells = geocoded.selectExpr("*", f"explode(sequence(1, {num_grids})) AS step")
    for axis, coordinate in (("north", "latitude"), ("east", "longitude")):
        cell = f"floor({coordinate} / {reach_degrees} * element_at(array{_CELLS_PER_RADIUS}, step))"
        cells = cells.selectExpr(
            "*", f"explode(sequence({cell} - {around}, {cell} + {around})) AS {axis}"
        )
    areas = df.filter(by_area).selectExpr(
        "*", f"{num_grids + 1} AS step", "area AS north", "0L AS east"
    )
    return points.union(cells.union(areas).filter("name IS NOT NULL"))


def _describe_differences() -> Column:
    """Return a comma-separated list of the difference types between a destination and its match."""
    coordinates_differ = F.expr(
        "NOT (latitude <=> matched_latitude AND longitude <=> matched_longitude)"
    )
    difference_types = F.array(
        *map(_classify_name_difference, schemas.PLACE_NAME_COLUMNS),
        F.when(coordinates_differ, "point"),
    )
    return F.array_join(F.array_distinct(F.array_compact(difference_types)), ",")


def _classify_name_difference(column: str) -> Column:
    staged, stored = column, f"matched_{column}"
    return (
        F.when(F.col(staged).eqNullSafe(F.col(stored)), None)
        .when(
            normalize_words(staged).eqNullSafe(normalize_words(stored)),
            "case_or_spacing",
        )
        .when(
            normalize_words(staged).isNull() | normalize_words(stored).isNull(),
            "missing_name",
        )
        .when(
            normalize_words(fix_mojibake(staged))
            == normalize_words(fix_mojibake(stored)),
            "decoding",
        )
        .otherwise("spelling")
    )


def _distance_km() -> Column:
    """Return the haversine distance to the match, or null if either side has no coordinates."""
    lat_term, lon_term = (
        f"pow(sin(radians(matched_{axis} - {axis}) / 2), 2)"
        for axis in ("latitude", "longitude")
    )
    half_chord = f"sqrt({lat_term} + cos(radians(latitude)) * cos(radians(matched_latitude)) * {lon_term})"
    return F.expr(f"nanvl(round({2 * _EARTH_RADIUS_KM} * asin({half_chord}), 3), NULL)")
