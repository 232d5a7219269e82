"""Test that DataFrame operators match plain windows and joins and distribute skewed keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    lag,
    lit,
    md5,
    median,
    row_number,
    udf,
)

from gleanery.operators import joins, ordering
from gleanery.operators.graphs import connected_components, follow_chains
from gleanery.operators.groups import (
    split_duplicate_candidates,
    top_per_key,
    with_first_occurrence,
)
from gleanery.operators.joins import lookup_join, materialize_lookup, sparse_join
from gleanery.operators.medians import exact_medians
from gleanery.operators.spelling import fuzzy_join
from gleanery.operators.staging import checkpoint, prevent_pushdown, scanned_bytes
from gleanery.settings import BROADCAST_BYTES, MIN_SLICE_ROWS
from tests.brute_force.sales import edit_distance
from tests.comparing import assert_same_rows, collect_rows


def window_by_value():
    return Window.partitionBy("key").orderBy("value", "id")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 3,000 rows with two thirds on a single key, including null keys, null values and ties."""
    key_expr = "case when id % 3 > 0 then 'hot' when id % 30 > 0 then string(id % 47) end as key"
    return checkpoint(
        spark.range(3000).selectExpr(
            "id", key_expr, "nullif(pmod(hash(id), 40), 7) as value"
        )
    )


def max_partition_share(df):
    sizes = [
        len(partition)
        for partition in df.select("id", F.hash(*df.columns)).rdd.glom().collect()
    ]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_global_and_in_partition_order(skewed, either_size):
    numbered_df = ordering.number_rows(skewed, ["key", "value", "id"], "no")
    expected = [
        (*row, row_no)
        for row_no, row in enumerate(skewed.orderBy("key", "value", "id").collect(), 1)
    ]
    assert collect_rows(numbered_df) == expected


def test_running_aggregates_match_window_functions(skewed, either_size):
    aggs = {
        "sum": ordering.total(col("value")),
        "before": ordering.previous_row(),
        "first": ordering.earliest_row(),
    }
    result_df = ordering.with_running_aggregates(
        skewed, ["key"], ["value", "id"], **aggs
    )
    preceding = window_by_value().rowsBetween(Window.unboundedPreceding, -1)
    running_sum = coalesce(F.sum("value").over(preceding), lit(0))
    expected_df = skewed.select(
        "id",
        running_sum,
        lag("id").over(window_by_value()),
        first("id").over(preceding),
    )
    assert_same_rows(
        result_df.select("id", "sum", "before.id", "first.id"),
        collect_rows(expected_df),
    )


def test_plan_stays_small_with_thousands_of_slices(skewed, configure, capsys):
    configure({"spark.sql.shuffle.partitions": "3000", MIN_SLICE_ROWS.name: "1"})
    ordering.with_running_aggregates(
        skewed, ["key"], ["id"], before=ordering.previous_row()
    ).explain()
    assert 12 <= capsys.readouterr().out.count("CASE WHEN") < 100


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(skewed, either_size, how):
    lookup_df = skewed.where("not key <=> '3'").groupBy("key").count()
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], ["id"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize(
    "limit, kind",
    [(2**20, "int"), (1000, "int"), (1000, "bigint"), (16, "int"), (0, "int")],
)
def test_sparse_join_matches_plain_join(skewed, configure, limit, kind):
    configure({BROADCAST_BYTES.name: str(limit)})
    keys = ["key", "value"]
    lookup_df = (
        skewed.where("id % 7 = 0")
        .groupBy("key", col("value").cast(kind).alias("value"))
        .count()
    )
    for how in ("inner", "semi"):
        assert_same_rows(
            sparse_join(skewed, lookup_df, keys, ["id"], how),
            collect_rows(skewed.join(lookup_df, keys, how)),
        )
    with pytest.raises(ValueError, match="only matching rows"):
        sparse_join(skewed, lookup_df, keys, ["id"], "left")


def test_sparse_join_filters_most_unmatched_rows_before_shuffle(
    spark, configure, monkeypatch
):
    configure({BROADCAST_BYTES.name: "4000"})
    monkeypatch.setattr(joins, "lookup_join", lambda df, *args, **kwargs: df)
    shuffled_df = sparse_join(
        spark.range(50_000), spark.range(0, 50_000, 50), ["id"], []
    )
    assert shuffled_df.where("id % 50 = 0").count() == 1000
    assert shuffled_df.count() < 2500


def test_skewed_key_is_distributed_across_tasks(skewed, as_if_huge, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    assert (
        max_partition_share(
            skewed.withColumn("no", row_number().over(window_by_value()))
        )
        > 0.66
    )
    assert (
        max_partition_share(
            lookup_join(skewed, skewed.groupBy("key").count(), ["key"], ["id"])
        )
        < 0.4
    )
    assert max_partition_share(ordering.number_rows(skewed, ["key", "id"], "no")) < 0.4
    assert (
        max_partition_share(
            ordering.with_running_aggregates(
                skewed, ["key"], ["id"], last=ordering.previous_row()
            )
        )
        < 0.4
    )


def test_lookup_is_broadcast_only_if_measured_size_is_small(spark, configure):
    configure({BROADCAST_BYTES.name: "10000"})
    digests_df = spark.range(2000).selectExpr("sha2(string(id), 256) as key")
    assert not materialize_lookup(digests_df)[1]
    assert materialize_lookup(digests_df.where("key < '01'"))[1]


def test_lookup_with_large_uncompressed_size_is_not_broadcast(
    spark, skewed, tmp_path, capsys
):
    spark.range(2000).selectExpr(
        "id", "array(repeat('x', 20000)) as notes"
    ).write.parquet(f"{tmp_path}/lookup")
    lookup_df = spark.read.parquet(f"{tmp_path}/lookup")
    assert scanned_bytes(lookup_df) < 100_000
    lookup_join(skewed, lookup_df, ["id"], []).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_shuffle_join_evaluates_each_row_once(spark, skewed, as_if_huge):
    evaluations = spark.sparkContext.accumulator(0)
    parsed_df = skewed.withColumn(
        "key", udf(lambda key: evaluations.add(1) or key)("key")
    )
    assert (
        len(
            lookup_join(
                parsed_df, skewed.groupBy("key").count(), ["key"], ["id"]
            ).collect()
        )
        == evaluations.value
    )


def test_size_estimate_stays_bounded_across_iterative_self_joins(spark):
    df = spark.range(2)
    for _ in range(8):
        df = checkpoint(df.join(df.select("id"), "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= 2**63


@pytest.mark.parametrize("limit", [2**20, 160, 0])
def test_duplicate_keys_are_never_classified_as_unique(skewed, configure, limit):
    configure({BROADCAST_BYTES.name: str(limit)})
    candidates, unique_rows = map(
        collect_rows, split_duplicate_candidates(skewed, ["key", "value"])
    )
    assert_same_rows(skewed, candidates + unique_rows)
    key_counts = Counter(row[1:] for row in candidates + unique_rows)
    assert {key_counts[row[1:]] for row in unique_rows} == ({1} if limit else set())


def test_duplicates_reference_first_occurrence_among_eligible_rows(skewed, either_size):
    is_eligible = col("id") % 5 > 0
    duplicates_df = with_first_occurrence(
        skewed, ["key"], ["value", "id"], among=is_eligible
    ).where("original is not null")
    first_ids_df = skewed.where(is_eligible & isnotnull("key")).select(
        "id", first("id").over(window_by_value()).alias("first")
    )
    assert_same_rows(
        duplicates_df.select("id", "original.id"),
        collect_rows(first_ids_df.where("id != first")),
    )


def test_top_rows_per_key(skewed):
    ranked_df = skewed.withColumn("rank", row_number().over(window_by_value()))
    expected_df = ranked_df.withColumn(
        "size", count("*").over(Window.partitionBy("key"))
    ).where("rank <= 3")
    assert_same_rows(
        top_per_key(skewed, ["key"], ["value", "id"], 3), collect_rows(expected_df)
    )


def test_exact_medians_match_builtin_median(skewed, either_size):
    keyed_df = skewed.where("key is not null")
    expected_df = keyed_df.groupBy("key").agg(count("value"), median("value"))
    assert_same_rows(
        exact_medians(keyed_df, ["key"], "value"), collect_rows(expected_df)
    )


def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark):
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("ab ", k=rng.randint(0, 9))) for _ in range(200)}
    )
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    expected = [
        (a, b, distance)
        for a in words
        for b in words
        if (distance := edit_distance(a, b)) <= 2
    ]
    assert_same_rows(
        fuzzy_join(words_df, "word", words_df.toDF("known"), "known", 2), expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *[(399, leaf) for leaf in range(200, 400)],
        (501, 502),
        (502, 500),
        (500, 501),
    ]
    roots = {range(1, 100): 0, range(201, 400): 200, range(501, 503): 500}
    expected = [(node, root) for nodes, root in roots.items() for node in nodes]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_follow_chains_stops_at_terminal_node_or_cycle(spark):
    edges = {node: node + 1 for node in range(32)} | {50: 51, 51: 52, 52: 51, 60: 60}
    starts_df = spark.createDataFrame([(0,), (29,), (50,), (60,), (70,)], "start int")
    paths = [range(33), range(29, 33), [50, 51, 52], [60], [70]]
    expected = [
        (path[0], node, hops) for path in paths for hops, node in enumerate(path)
    ]
    assert_same_rows(
        follow_chains(
            starts_df, spark.createDataFrame(edges.items(), "node int, next int")
        ),
        expected,
    )


def test_prevent_pushdown_avoids_recomputing_filtered_column(skewed, capsys):
    prevent_pushdown(skewed.withColumn("digest", md5("key")), "digest").where(
        "digest > '8'"
    ).explain()
    assert capsys.readouterr().out.count("md5(") == 1
