"""Tests for the generic operators, with size limits lowered to exercise large-data code paths."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterlake.functions.wallclock import HOUR, MINUTE
from meterlake.operators import joins, quantiles, reshape, sampling, timeline
from meterlake.schemas import LONG, schema_of
from meterlake.sources.tables import from_records
from tests.comparing import assert_same_rows

EVENTS_SCHEMA = schema_of(key=LONG, time=LONG, weight=LONG)


@pytest.mark.parametrize("sort_limit", [10**9, 450, 300, 1])
def test_quantiles_are_exact_for_any_sort_limit(spark, monkeypatch, sort_limit):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_SORT", sort_limit)
    rng = random.Random(3)
    groups = {
        "spread": [
            rng.uniform(-1, 1) * 10.0 ** rng.randint(-300, 300) for _ in range(400)
        ],
        "close": [1 + rng.randint(0, 200) * 1e-12 for _ in range(500)],
        "repeated": [7.5] * 300 + [0.0, -0.0, -2.0, 5e-324, -5e-324],
        None: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = spark.createDataFrame([*rows, ("no values", None)], "key string, x double")
    levels = [0, 0.25, 0.5, 0.9, 1]
    result = (
        quantiles.rank_values(df, ["key"], F.col("x"))
        .groupBy("key")
        .agg(F.array(*map(quantiles.quantile, levels), quantiles.nearest_rank(0.25)))
    )
    result = dict(result.collect())
    assert result.pop("no values") == [None] * 6
    for key, values in groups.items():
        expected = [
            *np.quantile(values, levels),
            np.quantile(values, 0.25, method="inverted_cdf"),
        ]
        np.testing.assert_allclose(result[key], expected, rtol=1e-13)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SHARD", 20)
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 2)
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 5 = 0 THEN NULL ELSE id % 40 END key"
    )
    df = spark.range(2000, numPartitions=7).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 60, 2).selectExpr("id key", "id * 10 label")
    expected = df.join(lookup_df, "key", how)
    assert_same_rows(
        joins.MaterializedLookup(lookup_df).attach_to(df, ["key"], how), expected
    )


def test_null_safe_full_join_keeps_keys_from_both_sides(spark):
    left = spark.createDataFrame([(None, "a"), (1, "b")], "key int, x string")
    right = spark.createDataFrame([(None, "c"), (2, "d")], "key int, y string")
    joined = joins.join_null_safe(left, right, ["key"], "full").collect()
    assert set(map(tuple, joined)) == {(None, "a", "c"), (1, "b", None), (2, None, "d")}


def test_rows_are_repeated_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 4)
    counts = [1, 4, 5, 8, 11]
    df = spark.createDataFrame(
        [(count, count) for count in counts], "name int, times int"
    )
    copies = sorted(map(tuple, reshape.repeat_rows(df, "times").collect()))
    assert copies == [(count, copy) for count in counts for copy in range(1, count + 1)]


def test_duplicate_rows_are_sampled_independently(spark, monkeypatch):
    monkeypatch.setattr(reshape, "COPIES_PER_CHUNK", 1000)
    df = spark.range(60_000).selectExpr("'all' stratum", "if(id % 3 = 0, -1, id) x")
    sample_counts = Counter(
        row.x for row in sampling.stratified_sample(df, ["stratum"], 20).collect()
    )
    assert sample_counts.total() == 3000
    assert sample_counts.pop(-1) == pytest.approx(1000, abs=100)
    assert set(sample_counts.values()) == {1}


def test_sample_is_unchanged_when_strata_exceed_broadcast_limit(spark, monkeypatch):
    df = spark.range(5000).selectExpr("nullif(id % 3, 0) stratum", "id % 400 x")
    broadcast_sample = sampling.stratified_sample(df, ["stratum"], 10).toArrow()
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert broadcast_sample.num_rows == 3 * 167
    assert_same_rows(sampling.stratified_sample(df, ["stratum"], 10), broadcast_sample)


@pytest.fixture(scope="module")
def instants(spark):
    """Return events before and after the epoch, many on or next to a time slice boundary."""
    rng = random.Random(5)
    times = {
        5 * MINUTE * rng.randint(-150, 150) + rng.choice([-1, 0, 0, 1])
        for _ in range(200)
    }
    rows = [(rng.randint(1, 2), time, rng.randint(1, 9)) for time in sorted(times)]
    return rows, spark.createDataFrame(rows, "key int, time long, weight int")


def test_range_sum_matches_brute_force(instants):
    rows, df = instants
    radius = 5 * MINUTE
    expected = {
        (
            key,
            time,
            weight,
            sum(w for k, t, w in rows if k == key and abs(t - time) <= radius),
        )
        for key, time, weight in rows
    }
    result = timeline.with_range_sum(df, ["key"], "time", "weight", radius).collect()
    assert sorted(map(tuple, result)) == sorted(expected)


def test_next_occurrence_is_found_across_empty_hours(instants):
    rows, df = instants
    expected = {
        time: min(
            (t for k, t, w in rows if k == key and w == 9 and t >= time), default=None
        )
        for key, time, _ in rows
    }
    assert any(
        next_time is None or next_time - time > 2 * HOUR
        for time, next_time in expected.items()
    )
    result = timeline.with_next_occurrence(df, "key", "time", F.col("weight") == 9)
    assert dict(result.select("time", "next_time").collect()) == expected


def test_timeline_operators_handle_skew_with_bounded_slices(spark, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_SLICE_ROWS", 40)
    rng, radius = random.Random(6), 5 * MINUTE
    dense_times = {*rng.sample(range(HOUR), 200), *rng.sample(range(900_000), 100)}
    sparse_times = rng.sample(range(-99 * HOUR, 99 * HOUR), 600)
    rows = [(1, time, rng.randint(1, 9)) for time in dense_times]
    rows += [(rng.randint(1, 3), time, rng.randint(1, 9)) for time in sparse_times]
    df = from_records(
        spark, [dict(zip(EVENTS_SCHEMA.names, row)) for row in rows], EVENTS_SCHEMA
    )

    slices = timeline.assign_time_slices(df, ["key"], "time").collect()
    assert max(Counter((row.key, row.slice) for row in slices).values()) <= 40
    sum_rows = timeline.with_range_sum(df, ["key"], "time", "weight", radius).collect()
    next_rows = timeline.with_next_occurrence(
        df, "key", "time", F.col("weight") == 9
    ).collect()
    prev_rows = timeline.with_previous(df, ["key"], "time").collect()
    assert len(sum_rows) == len(next_rows) == len(prev_rows) == len(rows)
    for sum_row, next_row, prev_row in zip(
        *map(sorted, (sum_rows, next_rows, prev_rows))
    ):
        key_events, event_time = [
            (t, w) for key, t, w in rows if key == sum_row.key
        ], sum_row.time
        assert sum_row.nearby == sum(
            w for t, w in key_events if abs(t - event_time) <= radius
        )
        assert next_row.next_time == min(
            (t for t, w in key_events if w == 9 and t >= event_time), default=None
        )
        assert prev_row.previous == max(
            ((t,) for t, _ in key_events if t < event_time), default=None
        )


@pytest.mark.parametrize(
    ("words", "most_kept"), [(2**22, 1000), (256, 1500), (1, 50_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_kept
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(50_000).withColumn("hash", F.xxhash64("id"))
    candidates = joins.bloom_prefilter(df, df.filter("id < 1000"), "hash").collect()
    assert set(range(1000)) <= {row.id for row in candidates}
    assert len(candidates) <= most_kept


def test_sample_is_unchanged_when_first_pass_keeps_too_few_candidates(
    spark, monkeypatch
):
    df = spark.range(5000).selectExpr("id % 20 stratum", "id x")
    expected = sampling.stratified_sample(df, ["stratum"], 10).toArrow()
    monkeypatch.setattr(sampling, "MARGIN", 0.5)
    assert_same_rows(sampling.stratified_sample(df, ["stratum"], 10), expected)


def test_flag_bloom_matches_keeps_all_rows_and_flags_candidates(spark, monkeypatch):
    monkeypatch.setattr(joins, "FILTER_WORDS", 16)
    df = spark.range(2000).selectExpr("id", "xxhash64(id % 1000) AS hash")
    build_df = df.filter("id < 100")
    result = joins.flag_bloom_matches(df, build_df, "hash", "flag").collect()
    flagged_ids = {row.id for row in result if row.flag}
    assert sorted(row.id for row in result) == list(range(2000))
    assert flagged_ids == {
        row.id for row in joins.bloom_prefilter(df, build_df, "hash").collect()
    }
    assert flagged_ids >= {*range(100), *range(1000, 1100)}
    assert len(flagged_ids) < 400
