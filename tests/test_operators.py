"""Test the skew-resistant operators against naive reference implementations."""

import random
from collections import Counter
from datetime import date
from itertools import combinations, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sessionflow import runtime
from sessionflow.operators import gaps, pairs
from sessionflow.operators.calendar import fill_calendar
from sessionflow.operators.copies import count_duplicates, expand_duplicates
from sessionflow.operators.joins import skew_join
from sessionflow.operators.lanes import with_range_bucket
from sessionflow.operators.neighbours import with_lag_and_lead
from sessionflow.operators.ranking import rank_by_count
from sessionflow.operators.runs import value_runs
from sessionflow.plans.inputs import shop_events
from tests.support import assert_same_rows, get_final_plan, make_df, collect_sorted_rows


def test_lag_and_lead_across_blocks_match_window_functions(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2]), n // 6, n) for n in rng.sample(range(400), 200)]
    df = make_df(spark, rows, "key int, block int, n int")
    window = Window.partitionBy("key").orderBy("n")
    assert_same_rows(
        with_lag_and_lead(df, ["key"], "block", ["n"], F.col("n")),
        df.withColumns(
            {"previous": F.lag("n").over(window), "next": F.lead("n").over(window)}
        ),
    )


def test_distinct_rows_in_one_block_are_sorted_across_partitions(spark):
    num_rows = 60_000
    df = spark.range(num_rows).selectExpr("int(NULL) AS key", "0 AS block", "id AS n")
    with runtime.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        lag_lead_df = with_lag_and_lead(df, ["key"], "block", ["n"], F.col("n"))
        rows = collect_sorted_rows(
            lag_lead_df.select("n", "previous", "next", F.spark_partition_id())
        )
    assert [row[:3] for row in rows] == [
        (n, n - 1 if n else None, n + 1 if n + 1 < num_rows else None)
        for n in range(num_rows)
    ]
    assert max(Counter(row[3] for row in rows).values()) < num_rows / 3


def test_outlier_id_does_not_skew_range_buckets(spark):
    long_tail_df = spark.range(50_000).selectExpr(
        "1 AS users", f"if(id = 0, {2**62}, id) AS id"
    )
    bucket_sizes = (
        with_range_bucket(long_tail_df, ["users"], ["id"]).groupBy("lane").count()
    )
    assert max(size for _, size in collect_sorted_rows(bucket_sizes)) < 50_000 / 8


@pytest.mark.parametrize("block_seconds", [1, 7, 1000])
def test_value_runs_are_independent_of_block_boundaries(spark, block_seconds):
    rng = random.Random(2)
    rows, expected = [], []
    for key in range(3):
        series = [
            (key, s, rng.choice([1, 1, 1, 2]), 1)
            for s in sorted(rng.sample(range(200), 90))
        ]
        runs = [list(run) for _, run in groupby(series, key=lambda row: row[2])]
        run_ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (*run[0][:3], len(run), end)
            for run, end in zip(runs, run_ends, strict=True)
        ]
        rows += series
    series = make_df(spark, rows, "key int, event_second bigint, value int, weight int")
    assert (
        collect_sorted_rows(value_runs(series, "key", "value", "weight", block_seconds))
        == expected
    )


@pytest.mark.parametrize("min_baskets", [1, 2, 4])
def test_frequent_pairs_match_brute_force_counts(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(pairs, "BASKET_ITEMS_PER_TASK", 3)
    rng = random.Random(3)
    baskets = [
        sorted(rng.sample(range(25), rng.choice([1, 2, 2, 3, 5, 12])))
        for _ in range(40)
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    actual = pairs.frequent_pairs(
        make_df(spark, items, "basket int, item int"), min_baskets
    )
    assert collect_sorted_rows(actual) == sorted(
        (*pair, n) for pair, n in counts.items() if n >= min_baskets
    )


def test_frequent_pairs_handles_huge_basket_without_enumerating_all_pairs(spark):
    crawler_items = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    shopper_items = make_df(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket bigint, item bigint"
    )
    actual = pairs.frequent_pairs(crawler_items.union(shopper_items))
    assert collect_sorted_rows(actual) == [(5, 6, 3), (5, 7, 2), (6, 7, 2)]


def test_pair_generation_for_large_baskets_is_spread_across_partitions(spark):
    items = spark.range(2_000).selectExpr("id % 2 AS basket", "id DIV 2 AS item")
    items_with_size = items.withColumn("basket_size", F.lit(1000)).coalesce(1)
    pairs_per_partition = (
        pairs._join_on_prefixes(items_with_size).groupBy(F.spark_partition_id()).count()
    )
    sizes = [size for _, size in collect_sorted_rows(pairs_per_partition)]
    assert sum(sizes) == 1000 * 999
    assert max(sizes) < sum(sizes) / 3


def test_gap_counts_from_slots_match_per_user_window(spark, awkward_data):
    events = shop_events(spark, awkward_data)
    previous_second = F.lag("event_second").over(
        Window.partitionBy("user_id").orderBy("event_second")
    )
    expected = events.select(
        (F.col("event_second") - previous_second).alias("gap_seconds")
    )
    actual = gaps.gap_counts(gaps.slots_with_seconds(events))
    assert_same_rows(actual, expected.dropna().groupBy("gap_seconds").count())


def test_rank_by_count_matches_row_number_window(spark):
    rng = random.Random(4)
    identifiers = [*range(100), 2**62, 2**62 + 1, -5]
    rows = [
        (rng.randrange(2), rng.randrange(4), identifier) for identifier in identifiers
    ]
    counts_df = make_df(spark, rows, "shelf int, users int, id bigint")
    expected_rank = F.row_number().over(
        Window.partitionBy("shelf").orderBy(F.desc("users"), "id")
    )
    assert_same_rows(
        rank_by_count(counts_df, "shelf", "users", "id"),
        counts_df.withColumn("position", expected_rank.cast("long")),
    )


def test_duplicates_are_numbered_across_chunks(spark):
    df = make_df(spark, [("a",)] * 5 + [(None,)] * 2 + [("b",)], "text string")
    expected = [(None, 0), (None, 1), *(("a", n) for n in range(5)), ("b", 0)]
    assert (
        collect_sorted_rows(expand_duplicates(count_duplicates(df), chunk=2))
        == expected
    )


def test_missing_dates_are_filled_with_zeros(spark):
    counts_df = make_df(
        spark, [(date(2024, 3, 4), 2), (date(2024, 3, 18), 5)], "week date, n bigint"
    )
    assert [
        n for _, n in collect_sorted_rows(fill_calendar(counts_df, "week", step_days=7))
    ] == [2, 0, 5]


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    spark_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with runtime.settings(spark, spark_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum("id"), F.sum("count"))
        )
