"""Tests for money-flow analyses on graphs with hubs, long chains and indirect paths."""

import itertools
import random
from unittest.mock import patch

import numpy as np
import pytest

from saldo.operators import graph, skew
from saldo.plans import flows
from saldo.schemas import POSTINGS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    make_dataframe,
    collect_sorted_rows,
    settings,
)


@pytest.fixture(autouse=True)
def large_table_plans(spark):
    with settings(spark, LARGE_DATA_SETTINGS), patch.object(
        skew, "MAX_BROADCAST_ROWS", 100
    ):
        yield


def make_postings(spark, edges):
    """Build postings from ``(payer, payee)`` or ``(payer, payee, day of January)`` edges."""
    rows = [
        (f"2018-01-{(day or [1])[0]:02}", payee, payer, 1, 1)
        for payer, payee, *day in edges
    ]
    return make_dataframe(spark, POSTINGS, rows)


def test_connected_components_converge_quickly_on_chain_and_star(spark, scratch):
    chain = [(n + 1, n) for n in range(999)]
    star = [(5000, n) for n in range(2000, 4000)]
    with patch.object(graph, "_merge_targets", wraps=graph._merge_targets) as merge_spy:
        components = flows.find_connected_components(
            make_postings(spark, [*chain, *star, (-1, -1)]), scratch
        )
    assert_rows(
        components.groupBy("group_id", "group_size", "group_postings").count(),
        [(0, 1000, 999, 1000), (2000, 2001, 2000, 2001), (-1, 1, 1, 1)],
    )
    assert merge_spy.call_count <= 12


def test_pagerank_matches_dense_power_iteration(spark, scratch):
    edges = (
        [(0, n, 1) for n in range(1, 60)]
        + [(n, n // 2, 2) for n in range(40)]
        + [(0, 1, 3)]
    )
    adjacency = np.zeros((60, 60))
    for payer, payee, _ in edges:
        adjacency[payee, payer] += 1
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    scores = np.full(60, 1 / 60)
    for _ in range(4):
        scores = 0.15 / 60 + 0.85 * (adjacency / adjacency.sum(axis=0)) @ scores
    ranks = collect_sorted_rows(
        flows.compute_pagerank(make_postings(spark, edges), scratch, iterations=4)
    )
    assert [score for _, score, _ in ranks] == pytest.approx(scores, rel=1e-12)


def test_trace_funds_finds_earliest_arrival_and_min_hops_on_chronological_paths(
    spark, scratch
):
    edges = [(0, 1, 20), (0, 2, 5), (2, 3, 5), (3, 1, 6), (1, 4, 7), (1, 5, 5)]
    edges += [(4, unknown_account, 9) for unknown_account in (0, 9)]
    known_accounts = make_dataframe(
        spark, "account_rk bigint", [(key,) for key in range(1, 6)]
    )
    assert_rows(
        flows.trace_funds_from_unknown_accounts(
            make_postings(spark, edges), known_accounts, scratch
        ),
        [
            (1, "2018-01-06", 1),
            (2, "2018-01-05", 1),
            (3, "2018-01-05", 2),
            (4, "2018-01-07", 4),
        ],
    )


@pytest.mark.parametrize("few_edges", [True, False])
def test_trace_funds_follows_chain_across_checkpoints(
    spark, scratch, monkeypatch, few_edges
):
    chain_length = 80 if few_edges else 7
    if not few_edges:
        monkeypatch.setattr(graph, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(graph, "HOPS_PER_WRITE", 3)
    # Every account has a direct edge from the source, but funds arrive earlier via the chain.
    accounts = range(1, chain_length + 1)
    edges = [(n - 1, n, 1 + n // 4) for n in accounts] + [(0, n, 30) for n in accounts]
    known_accounts = make_dataframe(
        spark, "account_rk bigint", [(n,) for n in accounts]
    )
    with patch.object(graph, "_advanced", wraps=graph._advanced) as advance_spy:
        traced = flows.trace_funds_from_unknown_accounts(
            make_postings(spark, edges), known_accounts, scratch
        )
    assert_rows(traced, [(n, f"2018-01-{1 + n // 4:02}", 1) for n in accounts])
    assert advance_spy.call_count == chain_length // graph.HOPS_PER_WRITE + 1


def test_finds_each_cycle_through_hub_once(spark, scratch):
    rng = random.Random(3)
    edges = {(rng.randrange(40), rng.randrange(40)) for _ in range(200)}
    edges |= {edge for n in range(40) for edge in ((20, n), (n, 20))}
    expected = [
        ("2018-01-01", a, b, c, 3)
        for a, b, c in itertools.permutations(range(40), 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= edges
    ]
    assert_rows(
        flows.find_circular_transfers(make_postings(spark, edges), scratch), expected
    )
