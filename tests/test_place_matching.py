"""Test fuzzy matching of corrupted destinations. The names and their corruptions are synthetic."""

import math
import random

from starwright import jobs
from tests.support.compare import values
from tests.support.tables import PLACE, line


def test_matches_each_corruption_type_and_skips_new_locations(spark, warehouse_of):
    members = [
        {"geography_id": 1, **PLACE},
        {"geography_id": 2, **PLACE, "latitude": 10.6},
        {"geography_id": 3, **PLACE, "order_city": "Brønnøy", "latitude": 40.0},
        {"geography_id": 4, **PLACE, "order_state": "Eastmark", "latitude": -30.0},
    ]
    cases = [
        ({"order_city": " ELMSTEAD"}, (1, "case_or_spacing", 0)),
        ({"order_city": "BrÃ¸nnÃ¸y", "latitude": 40.0}, (3, "decoding", 0)),
        ({"order_city": "Bronnoy", "latitude": 40.002}, (3, "spelling,point", 0)),
        ({"order_city": "Elmsetad", "latitude": 10.5999}, (2, "spelling,point", 0)),
        ({"order_city": "Elmsted", "latitude": 10.5001}, (1, "spelling,point", 0)),
        ({"order_city": None, "latitude": 10.6}, (2, "missing_name", 0)),
        ({"latitude": None}, (1, "point", 1)),
        ({"latitude": math.nan, "order_state": "Eastmark"}, (4, "point", 0)),
    ]
    negative_cases = [
        {},
        {"order_city": "Oakhurst", "latitude": 10.5001},
        {"latitude": 10.55},
        {"latitude": 15.0},
    ]
    staged_rows = [
        line(i, **overrides)
        for i, overrides in enumerate([*(attrs for attrs, _ in cases), *negative_cases])
    ]

    matches_df = jobs.match_misspelt_places(
        spark, warehouse_of(dim_geography=members, stg_orders=staged_rows)
    )

    assert values(matches_df, "geography_id", "differences", "alternatives") == {
        match: 1 for _, match in cases
    }


def test_short_names_match_within_search_radius(spark, warehouse_of):
    staged_rows = [
        line(1, order_city="Lina", latitude=10.5001),
        line(2, order_city="Lim", latitude=10.51),
    ]
    warehouse = warehouse_of(
        dim_geography=[{"geography_id": 1, **PLACE, "order_city": "Lima"}],
        stg_orders=staged_rows,
    )
    assert values(jobs.match_misspelt_places(spark, warehouse), "order_city") == {
        "Lina": 1
    }
    assert jobs.match_misspelt_places(spark, warehouse, reach_degrees=0.02).count() == 2


def test_jittered_coordinates_in_dense_city_match_original_member(
    spark, warehouse_of, nothing_is_small
):
    rng = random.Random(0)
    members = [
        {
            "geography_id": key,
            **PLACE,
            "latitude": key // 40 * 0.005 - 0.1,
            "longitude": key % 40 * 0.005 - 0.1,
        }
        for key in range(1_600)
    ]
    jittered = {
        member["latitude"] + rng.uniform(-0.0009, 0.0009): member for member in members
    }
    staged_rows = [
        line(member["geography_id"], latitude=latitude, longitude=member["longitude"])
        for latitude, member in jittered.items()
    ]

    matches_df = jobs.match_misspelt_places(
        spark, warehouse_of(dim_geography=members, stg_orders=staged_rows)
    )

    expected = {
        (latitude, member["geography_id"]): 1 for latitude, member in jittered.items()
    }
    assert values(matches_df, "latitude", "geography_id") == expected
    assert max(values(matches_df, "distance_km")) <= 0.101
