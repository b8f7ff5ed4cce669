"""Test generic operators against brute-force results on skewed data, where one key has a third of the rows."""

import random
from collections import Counter
from datetime import date, timedelta
from unittest import mock

import pytest
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.operators.constraints import require_foreign_keys, require_primary_key
from starwright.operators.graphs import connected_components, resolve_chains
from starwright.operators.joins import lookup_join, star_join
from starwright.operators.keys import with_dense_keys, with_surrogate_keys
from starwright.operators.rows import with_previous_version
from starwright.operators.timeline import as_of_join, compute_coverage, build_timeline
from tests.support.compare import get_physical_plan, values


@pytest.fixture
def skewed(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 != 1 THEN id % 1000 END"
    return spark.range(30_000, numPartitions=24).selectExpr("id", f"{key_expr} AS key")


@pytest.fixture
def names(spark):
    return spark.range(-1, 900).selectExpr(
        "int(nullif(id, -1)) AS key", "string(id) AS name"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_lookup_matches_unsalted_join(
    skewed, names, nothing_is_small, how, null_safe
):
    salted_df = lookup_join(skewed, names, "key", how, null_safe=null_safe)
    expected_df = skewed.join(
        names,
        skewed.key.eqNullSafe(names.key) if null_safe else skewed.key == names.key,
        how,
    )
    compare_cols = [name for name in salted_df.columns if name != "key"]
    assert "_salt" in get_physical_plan(salted_df)
    assert values(salted_df, *compare_cols) == values(expected_df, *compare_cols)


def test_hot_key_is_distributed_across_partitions(
    skewed, names, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    joined_df = lookup_join(skewed, names, "key").select(
        "key", F.spark_partition_id().alias("task")
    )
    hot_key_counts = [
        count
        for (key, _), count in values(joined_df, "key", "task").items()
        if key == 7
    ]
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert max(hot_key_counts) < sum(hot_key_counts) / 2


def test_duplicate_rows_stay_distributed_through_chained_lookups(
    spark, nothing_is_small, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    join_keys = [f"key_{n}" for n in range(8)]
    duplicates_df = spark.range(30_000, numPartitions=24).selectExpr(
        *(f"sign(id + 1) AS {key}" for key in join_keys)
    )
    joined_df = star_join(
        duplicates_df, *(spark.range(3).toDF(key) for key in join_keys)
    )
    assert (
        max(
            values(
                joined_df.selectExpr("spark_partition_id() AS task"), "task"
            ).values()
        )
        < 10_000
    )


def test_small_table_is_broadcast(skewed, names):
    plan = get_physical_plan(lookup_join(skewed, names, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_generated_keys_are_deterministic_and_unique(spark):
    df = spark.range(40_000).selectExpr("nullif(id, 0) AS member")
    dense_keys = values(with_dense_keys(df, "key", ["member"]), "key", "member")
    assert sorted(key for key, _ in dense_keys.elements()) == list(range(1, 40_001))
    assert dense_keys == values(
        with_dense_keys(df.repartition(5), "key", ["member"]), "key", "member"
    )

    surrogate_keys = values(
        with_surrogate_keys(df, "key", ["member"], last_key=99), "key"
    )
    assert len(surrogate_keys) == 40_000 and min(surrogate_keys) > 99


@pytest.fixture(scope="module")
def tangled_history():
    """Return (key, id, start, end) versions with overlaps, gaps and tied dates, skewed towards id 0."""
    rng = random.Random(0)
    versions = []
    for key in rng.sample(range(-(10**6), 10**6), 600):
        start = date(2015, 1, 1) + timedelta(5 * rng.randrange(200))
        end = None if rng.random() < 0.01 else start + timedelta(rng.randint(-2, 12))
        versions.append((key, rng.choice([0, rng.randint(1, 30)]), start, end))
    return [
        *versions,
        (2 * 10**6, 0, date(1, 1, 1), date(1999, 1, 1)),
        (3 * 10**6, 0, date(9999, 1, 1), None),
    ]


HISTORY_SCHEMA = "sk long, id long, effective_from date, effective_to date"


def test_as_of_joins_match_brute_force(spark, tangled_history, nothing_is_small):
    history_df = spark.createDataFrame(tangled_history, HISTORY_SCHEMA)
    days = [date(2014, 12, 1) + timedelta(n) for n in range(1_100)]
    days += [None, date(1970, 1, 1), date(2100, 1, 1), date.max]
    probes = [(natural_id, day) for natural_id in (0, 1, 2, 99, None) for day in days]
    expected = Counter()
    for natural_id, day in probes:
        versions = [
            version for version in tangled_history if version[1] == natural_id and day
        ]
        matches = [
            (start, key)
            for key, _, start, end in versions
            if start <= day <= (end or day)
        ]
        expected[
            natural_id,
            day,
            max(matches)[1] if matches else None,
            len(matches) if versions else None,
        ] += 1

    probes_df = spark.createDataFrame(probes, "id long, day date")
    joined_df = probes_df
    for intervals_df in (
        build_timeline(history_df, ["id"], "sk"),
        compute_coverage(history_df, ["id"]),
    ):
        joined_df = as_of_join(
            joined_df, "day", {("id",): intervals_df}, profile=probes_df
        )
    assert "_era" in get_physical_plan(joined_df)
    assert values(joined_df, "id", "day", "sk", "versions") == expected


def test_timeline_handles_50_000_nested_versions_of_one_key(spark):
    bounds = (
        "date_from_unix_date(int(id)) AS effective_from",
        "date_from_unix_date(int(99998 - id)) AS effective_to",
    )
    timeline_df = build_timeline(
        spark.range(50_000).selectExpr("id AS sk", "0 AS id", *bounds), ["id"], "sk"
    )
    innermost_sk = "least(unix_date(valid_from), 99998 - unix_date(valid_from))"
    checks_df = timeline_df.selectExpr(
        f"sk = {innermost_sk} AS is_right", "datediff(valid_until, valid_from) AS days"
    )
    assert checks_df.groupBy("is_right", "days").count().collect() == [
        (True, 1, 99_999)
    ]


def test_star_join_detects_all_hot_keys_in_one_query(skewed, names, nothing_is_small):
    facts_df = skewed.selectExpr("key AS a", "key + 1 AS b", "key + 2 AS c")
    with mock.patch.object(
        type(facts_df), "collect", autospec=True, side_effect=type(facts_df).collect
    ) as collect_spy:
        joined_df = star_join(
            facts_df, *(names.toDF(key, f"{key}_name") for key in facts_df.columns)
        )
    assert (
        collect_spy.call_count == 1
        and get_physical_plan(joined_df).count("explode(sequence") == 3
    )


def test_previous_versions_match_brute_force(spark, tangled_history):
    sorted_versions = sorted(
        (natural_id, start, key) for key, natural_id, start, _ in tangled_history
    )
    pairs = zip(sorted_versions, [(None, None, None), *sorted_versions])
    expected = Counter(
        (current[2], previous[2] if previous[0] == current[0] else None)
        for current, previous in pairs
    )
    result_df = with_previous_version(
        spark.createDataFrame(tangled_history, HISTORY_SCHEMA), "id", "sk", ["sk"]
    )
    assert values(result_df, "sk", "previous.sk") == expected


def test_long_chain_and_large_star_each_form_one_connected_component(spark):
    chain_df = spark.range(1_000).selectExpr("id AS a", "id + 1 AS b")
    star_df = spark.range(5_001, 6_000).selectExpr("5000L AS a", "id AS b")
    components_df = connected_components(chain_df.union(star_df)).selectExpr(
        "node >= 5000 AS in_star", "component"
    )
    component_sizes = values(components_df, "in_star", "component")
    assert sorted(component_sizes.values()) == [1_000, 1_001]
    assert len({component for _, component in component_sizes}) == 2


def test_resolve_chains_finds_terminal_nodes_and_flags_cycles(spark):
    edges = {
        **{n: n + 1 for n in range(300)},
        500: 501,
        501: 502,
        502: 503,
        503: 501,
        600: 600,
    }
    chains_df = resolve_chains(
        spark.createDataFrame(edges.items(), "name int, target int"), scope=[]
    )
    assert values(chains_df.filter("ends"), "target") == {300: 300}
    assert set(values(chains_df.filter("NOT ends"), "name")) == {
        500,
        501,
        502,
        503,
        600,
    }


@pytest.mark.parametrize("key", ["id % 2", "nullif(id, 1)"])
def test_duplicate_or_null_primary_key_raises(spark, key):
    with pytest.raises(IntegrityError):
        require_primary_key(spark.range(3).selectExpr(f"{key} AS key"), "key")


@pytest.mark.parametrize(
    "column, value",
    [("customer_sk", "NULL"), ("customer_sk", "9"), ("shipping_id", "9")],
)
def test_null_or_orphan_foreign_key_raises(spark, column, value):
    facts_df = spark.range(1).selectExpr(f"bigint({value}) AS {column}")
    with pytest.raises(IntegrityError):
        require_foreign_keys(facts_df, {column: spark.range(3).toDF(column)})
