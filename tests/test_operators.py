"""Test the generic operators against brute-force results on skewed data."""

import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from saldo.operators import ordered, skew, versions
from saldo.operators.constraints import constraint_violations
from saldo.schemas import CURRENCIES, ValidityColumns
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    get_executed_plan,
    make_dataframe,
    collect_sorted_rows,
    settings,
)

VALIDITY = ValidityColumns("entity", "first", "last")
VERSIONS_SCHEMA = "entity int, first date, last date, value int"


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def day(offset):
    return date(2018, 1, 1) + timedelta(days=offset)


@pytest.fixture
def history():
    """Return versions with nested, overlapping, inverted and open-ended validity intervals."""
    rng = random.Random(1)
    return [
        (
            entity,
            day(start),
            rng.choice([None, *[day(start + n) for n in (-2, 0, 1, 3, 9, 40)]]),
            v,
        )
        for entity in range(40)
        for start in rng.sample(range(40), rng.choice([1, 3, 12]))
        for v in [rng.choice([None, 1, 2])]
    ]


def valid_versions(history, entity, as_of_date):
    return [
        v for v in history if v[0] == entity and v[2] and v[1] <= as_of_date <= v[2]
    ]


def expand_intervals_by_day(intervals_df):
    return Counter(
        (entity, start + timedelta(days=n), value)
        for entity, start, end, value in collect_sorted_rows(intervals_df)
        for n in range((end - start).days + 1)
    )


def test_effective_intervals_use_latest_starting_valid_version_per_day(spark, history):
    expected = Counter(
        (entity, day(n), max(candidates, key=lambda version: version[1])[3])
        for entity in range(40)
        for n in range(90)
        if (candidates := valid_versions(history, entity, day(n)))
    )
    intervals_df = versions.to_effective_intervals(
        make_dataframe(spark, VERSIONS_SCHEMA, history), VALIDITY
    )
    merged_df = versions.merge_adjacent_intervals(intervals_df, VALIDITY)
    assert (
        expand_intervals_by_day(intervals_df)
        == expand_intervals_by_day(merged_df)
        == expected
    )

    exclusive_ends = {
        (entity, end + timedelta(days=1), value)
        for entity, _, end, value in collect_sorted_rows(merged_df)
    }
    assert not exclusive_ends & {
        (entity, start, value)
        for entity, start, _, value in collect_sorted_rows(merged_df)
    }


@pytest.mark.parametrize("slots", [1, 4, 64])
def test_interval_join_result_is_independent_of_slot_count(spark, history, slots):
    history.append((0, date(1, 1, 1), date(9999, 12, 31), 9))
    probe_rows = [
        (entity, day(n)) for entity in (*range(10), None) for n in (-20_000, *range(60))
    ]
    joined_df = versions.join_versions(
        make_dataframe(spark, "who int, day date", probe_rows),
        make_dataframe(spark, VERSIONS_SCHEMA, history),
        VALIDITY,
        key="who",
        day="day",
        take={"since": F.col("first")},
        slots=slots,
    )
    no_match = [(None, None)]
    expected = [
        (*row, v[1])
        for row in probe_rows
        for v in valid_versions(history, *row) or no_match
    ]
    assert_rows(joined_df, expected)


def test_interval_join_handles_hot_key_with_daily_versions(spark, history):
    history += [(-1, day(n), day(n + n % 3), n) for n in range(-200, 200)]
    probe_rows = [(-1 if n % 2 else n % 40, day(n % 61), n) for n in range(4000)]
    probe_df = make_dataframe(spark, "who int, day date, n int", probe_rows)
    hot_keys = skew.HotKeys.of(probe_df.where("who < 1"), "who")
    joined_df = versions.join_versions(
        hot_keys.deal(probe_df, "who", "n"),
        make_dataframe(spark, VERSIONS_SCHEMA, history),
        VALIDITY,
        key="who",
        day="day",
        take={"since": F.col("first")},
        how="inner",
        slots=16,
        hot=hot_keys,
    )
    assert_rows(
        joined_df,
        [(*row, v[1]) for row in probe_rows for v in valid_versions(history, *row[:2])],
    )


def test_medians_are_exact_across_blocks(spark, scratch):
    rng = random.Random(2)
    groups = {
        "huge": [rng.random() for _ in range(2000)],
        "odd": [rng.random() for _ in range(501)],
        "ties": [1.0] * 300 + [2.0] * 300,
        None: [5.0],
    }
    rows = [(group, v) for group, values in groups.items() for v in [None, *values]]
    medians_df = ordered.exact_median(
        make_dataframe(spark, "g string, v double", rows), ["g"], "v", scratch
    )
    assert_rows(
        medians_df,
        [(group, len(v), statistics.median(v)) for group, v in groups.items()],
    )


def test_running_totals_carry_across_blocks(spark, scratch):
    group_sizes = {None: 700, "a": 1, "b": 2000, "c": 3}
    rows = [
        (group, n, n % 7 - 2)
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    input_df = make_dataframe(spark, "g string, n int, v int", rows)
    result_df = ordered.with_running_total(input_df, ["g"], ["n"], "v", scratch)
    assert_rows(
        result_df,
        [(group, n, v, sum(k % 7 - 2 for k in range(n + 1))) for group, n, v in rows],
    )


@pytest.mark.parametrize("piece_rows", [1, 16, 4096])
def test_select_by_running_total_is_independent_of_chunk_size(
    spark, scratch, piece_rows
):
    weights = [n % 5 * 3 for n in range(3000)]
    with patch.object(ordered, "PIECE_ROWS", piece_rows):
        result_df = ordered.select_by_running_total(
            make_dataframe(spark, "n int, w int", enumerate(weights)),
            group_by=[],
            order_by=["n"],
            weight="w",
            wanted=lambda low, high, _: F.floor(low / 1000) < F.floor(high / 1000),
            scratch=scratch,
        )
    expected = [
        (n, weights[n], running_total, sum(weights))
        for n, running_total in enumerate(accumulate(weights))
        if (running_total - weights[n]) // 1000 < running_total // 1000
    ]
    assert_rows(result_df, expected)


def test_previous_row_is_found_across_blocks(spark, scratch):
    group_sizes = {None: 700, "a": 1, "b": 2000, "c": 3}
    rows = [(group, n) for group, size in group_sizes.items() for n in range(size)]
    result_df = ordered.with_previous(
        make_dataframe(spark, "g string, n int", rows), ["g"], ["n"], scratch
    )
    expected = [(group, n, n - 1 if n else None) for group, n in rows]
    assert_rows(result_df.selectExpr("g", "n", "previous.n AS before"), expected)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame (one third key 0, one third null keys) and a lookup table."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    skewed_df = spark.range(30_000).withColumn("key", key)
    lookup_df = spark.range(1000).selectExpr("id DIV 2 AS key", "id AS detail")
    return skewed_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, 1000], ids=["salted", "broadcast"])
def test_skewed_join_matches_regular_join(lopsided, how, limit):
    skewed_df, lookup_df = lopsided
    with patch.object(skew, "MAX_BROADCAST_ROWS", limit):
        joined_df = skew.skewed_join(skewed_df, lookup_df, "key", "id", how=how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert ("BroadcastHashJoin" in get_executed_plan(joined_df)) == bool(limit)


def test_hot_keys_are_distributed_across_partitions(lopsided):
    skewed_df, lookup_df = lopsided
    joined_df = skew.HotKeys.of(skewed_df, "key").join(
        skewed_df, lookup_df, "key", "id", how="left"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < 2 * sum(partition_sizes) / 8


def test_constraint_checks_count_violating_rows(spark):
    rows = [(1, "2018-01-01", None, "ЖУК", "ЖУКИ")] * 3 + [
        (None, "2018-01-01", None, None, "")
    ]
    assert_rows(
        constraint_violations(make_dataframe(spark, CURRENCIES, rows), CURRENCIES).drop(
            "table_name"
        ),
        [
            ("primary_key", "currency_rk,data_actual_date", 2),
            ("not_null", "currency_rk", 1),
            ("not_null", "data_actual_date", 0),
            ("max_length", "currency_code", 0),
            ("max_length", "code_iso_char", 3),
        ],
    )
