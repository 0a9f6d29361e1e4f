"""Tests for source mixing: min-cost flow against brute force, and sampled sizes against their targets."""

import random
from collections import Counter
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows, split_on_whitespace
from tests.support import rows_of
from tierlake.llm.mixing import (
    cyclic_weights,
    mix_sources,
    plan_mix,
    solve_min_cost_flow,
    allocate_budget,
)


def test_excess_budget_of_capped_source_is_redistributed_by_weight():
    targets = allocate_budget(
        Fraction(1000),
        {"a": 5, "b": 2, "c": 1, "d": 2},
        {"a": 10, "b": 100, "c": 500, "d": 390},
        3,
    )
    assert targets == {"a": 30, "b": 300, "c": Fraction(670, 3), "d": Fraction(1340, 3)}


@pytest.mark.parametrize("seed", range(12))
def test_solver_maximizes_flow_and_minimizes_repetition(seed):
    rng = random.Random(seed)
    supply = {
        ("a",): 2,
        ("a", "b"): rng.choice([2, 4]),
        ("b", "c"): 2,
        ("c",): rng.choice([1, 4]),
    }
    quotas = {source: rng.randrange(9) for source in "abc"}
    arcs = [(pattern, source) for pattern in supply for source in pattern]

    def score_flow(amounts):
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        if any(outflow[p] > 2 * supply[p] for p in supply) or any(
            inflow[s] > quotas[s] for s in quotas
        ):
            return -1, 0
        return sum(amounts), -sum(
            Fraction(i, supply[p]) for p in supply for i in range(1, outflow[p] + 1)
        )

    flows = solve_min_cost_flow(supply, quotas, 2)
    flow_ranges = (
        range(min(2 * supply[pattern], quotas[source]) + 1) for pattern, source in arcs
    )
    assert score_flow([flows[pattern][source] for pattern, source in arcs]) == max(
        map(score_flow, product(*flow_ranges))
    )


def test_overlapping_sources_reach_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            "w " * rng.randrange(1, 30),
            rng.choice(["web"] * 6 + ["web,news", "news", "code,web"]),
        )
        for n in range(900)
    ]
    mixes = [
        plan_mix(
            documents(spark, rows, partitions),
            {"web": 1, "news": 2, "code": 1},
            F.split("source", ","),
            seed=seed,
        )
        for partitions, seed in ((1, 0), (7, 0), (1, 1))
    ]
    samples = [
        rows_of(mix.documents, "doc_id", "size", "copies", "sources", "credited")
        for mix in mixes
    ]
    assert samples[0] == samples[1] != samples[2]
    sampled_sizes = Counter()
    for _, size, copies, sources, credited in samples[0]:
        assert copies == len(credited) <= 3 and set(credited) <= set(sources)
        for source in credited:
            sampled_sizes[source] += size
    for source, target in rows_of(mixes[0].sources, "source", "target"):
        assert sampled_sizes[source] == pytest.approx(target, abs=60)


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    weights = cyclic_weights(5, 2, 1)
    docs_df = documents(spark, rows)
    mix = plan_mix(docs_df, weights)
    assert Counter(rows_of(mix.documents, "doc_id", "size")) == Counter(
        (row[0], len(split_on_whitespace(row[1]))) for row in rows
    )
    assert [row.source for row in mix.sources.collect()] == ["B", "a", None]
    mixed_df = mix_sources(docs_df, weights)
    planned_df = mix.documents.select("doc_id", F.explode("credited"))
    assert mixed_df.columns == docs_df.columns and rows_of(
        mixed_df, "doc_id"
    ) == rows_of(planned_df, "doc_id")


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), {"web": 1}).count() == 0
