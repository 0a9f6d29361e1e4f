"""Mix sources to target weights, where a document may belong to multiple sources.

Word counts are aggregated by *pattern*, the set of sources a document belongs to. A min-cost flow then
allocates each pattern's words to its sources' quotas. Each additional pass over a pattern costs more than
the last, which keeps repetition as low and as even as the quotas allow. Finally, each pattern's documents
are sorted by a seeded hash, repeated once per pass, and split among the sources at the cumulative flows.
Since documents are never split, the gap at the final cutoff is filled with smaller ones from just past it.

Only one row per pattern is collected to the driver.
"""

from __future__ import annotations

import json
from collections import defaultdict, deque
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.frames import create_local_df
from tierlake.llm.cluster import (
    broadcast_if_small,
    unique_column_name,
    with_running_total,
)
from tierlake.llm.words import word_count
from tierlake.scratch import materialize

Source = str | None
SourcePattern = tuple[Source, ...]
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# Number of times the repetition cost increases during each pass over a pattern.
_COST_STEPS_PER_PASS = 16

# How far past the final cutoff to look for filler documents, in multiples of the pattern's longest document.
_FILLER_LOOKAHEAD = 4

_ALLOCATION_SCHEMA = "pattern string, pattern_size bigint, longest bigint, sources array<string>, cuts array<bigint>"


class MixPlan(NamedTuple):
    """The per-document and per-source allocations of a mix.

    ``documents`` has ``doc_id``, ``sources``, ``size``, ``copies`` and ``credited`` (the source of each copy).
    ``sources`` has ``source``, ``source_size``, ``target`` and ``routed``. ``routed`` falls short of the
    target only when sources compete for the same documents.
    """

    documents: DataFrame
    sources: DataFrame


def cyclic_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    sources: Column | None = None,
    budget: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Compute how many copies of each document go into a mix of ``budget`` times the total word count.

    ``sources`` is an array of source names and defaults to the value of the ``source`` column. The budget
    is allocated by weight, with each source capped at ``max_passes`` times its size and any excess
    redistributed to the others. Documents are never split, so a source deviates from its allocation by
    at most one document per pattern. The result is deterministic for a given input and seed.

    Null is a regular source and is also assigned to documents with no sources. A source with no weight
    gets no allocation. Null or empty text has size 0 and is never selected, and long text is never
    truncated. Duplicate rows and rows with a null ID count as separate documents. Empty input gives an
    empty mix. Other columns are ignored.
    """
    spark = docs.sparkSession
    source_names = (F.array("source") if sources is None else sources).cast(
        "array<string>"
    )
    pattern = F.when(
        F.size(source_names) > 0, F.array_sort(F.array_distinct(source_names))
    ).otherwise(F.array(F.lit(None)))
    doc_sizes = materialize(
        docs.select(
            F.col("doc_id").cast("bigint"),
            F.to_json(pattern).alias("pattern"),
            word_count(F.col("text").cast("string")).alias("size"),
        )
    )
    pattern_stats = sorted(
        doc_sizes.groupBy("pattern")
        .agg(F.sum("size"), F.count("*"), F.max("size"))
        .collect()
    )
    supply = {tuple(json.loads(key)): size for key, size, _, _ in pattern_stats}
    source_sizes = _compute_source_sizes(supply)
    source_weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = allocate_budget(
        Fraction(budget) * sum(supply.values()),
        source_weights,
        source_sizes,
        max_passes,
    )
    flows = solve_min_cost_flow(
        supply,
        {source: round(target) for source, target in targets.items()},
        max_passes,
    )

    routed_words: dict[Source, int] = defaultdict(int)
    for flow in flows.values():
        for source, n_words in flow.items():
            routed_words[source] += n_words
    report_rows = [
        (source, size, float(targets[source]), routed_words[source])
        for source, size in source_sizes.items()
    ]
    allocation_rows = [
        (
            key,
            size,
            max_doc_size,
            list(pattern_sources),
            list(
                accumulate(flows[pattern_sources][source] for source in pattern_sources)
            ),
        )
        for (key, size, _, max_doc_size), pattern_sources in zip(pattern_stats, supply)
    ]
    allocations = broadcast_if_small(
        create_local_df(spark, allocation_rows, _ALLOCATION_SCHEMA),
        len(allocation_rows),
    )
    sort_keys = [F.xxhash64(F.lit(seed), "doc_id"), F.col("doc_id"), F.col("size")]
    ordered_docs = with_running_total(
        doc_sizes,
        sum(row[2] for row in pattern_stats),
        "pattern",
        sort_keys,
        F.col("size"),
        "before",
    )
    ordered_docs = materialize(ordered_docs).join(allocations, "pattern")
    return MixPlan(
        _assign_passes_to_sources(
            ordered_docs.join(
                broadcast_if_small(
                    _select_filler_documents(ordered_docs), len(allocation_rows)
                ),
                "pattern",
                "left",
            ),
            max_passes,
        ),
        create_local_df(
            spark,
            report_rows,
            "source string, source_size bigint, target double, routed bigint",
        ),
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample ``docs`` to the copy counts from ``plan_mix``, keeping all columns.

    Rows with the same ID, including null, split their copies as evenly as rounding allows.
    """
    join_key = unique_column_name(docs, "mixed_id")
    copies_col = unique_column_name(docs, "copies")
    planned_docs = plan_mix(docs, weights, **options).documents.filter("size > 0")
    copies_per_id = planned_docs.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.round(F.avg("copies")).cast("int").alias(copies_col)
    )
    selected = materialize(copies_per_id.filter(F.col(copies_col) > 0))
    joined = docs.join(
        broadcast_if_small(selected, selected.count()),
        F.col("doc_id").eqNullSafe(F.col(join_key)),
    )
    return joined.withColumn(
        join_key, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(join_key, copies_col)


def allocate_budget(
    budget: Fraction,
    weights: Mapping[Source, float],
    sizes: Mapping[Source, int],
    max_passes: int,
) -> dict[Source, Fraction]:
    """Allocate ``budget`` by weight, capping each source at ``max_passes`` times its size."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights cannot be negative")
    targets = dict.fromkeys(sizes, Fraction(0))
    positive_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    remaining_weight = sum(positive_weights.values())
    # Process sources in the order they reach their cap, so any excess is redistributed to the rest.
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            budget * positive_weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        budget -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def solve_min_cost_flow(
    supply: Mapping[SourcePattern, int], quotas: Mapping[Source, int], max_passes: int
) -> dict[SourcePattern, dict[Source, int]]:
    """Compute how many words each pattern supplies to each of its sources using min-cost max-flow.

    Only a pattern's capacity increments have a cost, and each costs more than the last. Adding them in
    cost order and saturating each along augmenting paths is therefore equivalent to the successive
    shortest path algorithm.
    """
    flows = {pattern: dict.fromkeys(pattern, 0) for pattern in supply}
    unmet_quotas = dict(quotas)
    suppliers: dict[Source, list[SourcePattern]] = defaultdict(list)
    for pattern in supply:
        for source in pattern:
            suppliers[source].append(pattern)
    # Sources with no path to an unmet quota. Once exhausted, a source stays exhausted.
    exhausted: set[Source] = set()
    for step in range(1, max_passes * _COST_STEPS_PER_PASS + 1):
        for pattern, size in supply.items():
            residual_capacity = size * step // _COST_STEPS_PER_PASS - sum(
                flows[pattern].values()
            )
            while residual_capacity and (
                path := _find_augmenting_path(
                    pattern, flows, suppliers, unmet_quotas, exhausted
                )
            ):
                reverse_edges = [
                    (supplier, source)
                    for (supplier, _), (_, source) in zip(path[1:], path)
                ]
                bottleneck = min(
                    residual_capacity,
                    unmet_quotas[path[-1][1]],
                    *(flows[supplier][source] for supplier, source in reverse_edges),
                )
                for supplier, source in path:
                    flows[supplier][source] += bottleneck
                for supplier, source in reverse_edges:
                    flows[supplier][source] -= bottleneck
                unmet_quotas[path[-1][1]] -= bottleneck
                residual_capacity -= bottleneck
    return flows


def _find_augmenting_path(
    start: SourcePattern,
    flows: Mapping[SourcePattern, Mapping[Source, int]],
    suppliers: Mapping[Source, Sequence[SourcePattern]],
    unmet_quotas: Mapping[Source, int],
    exhausted: set[Source],
) -> list[tuple[SourcePattern, Source]]:
    """Find a path to an unmet quota using BFS. Each edge except the last frees capacity in the next pattern."""
    paths = deque([(start, source)] for source in start if source not in exhausted)
    visited = set(start)
    while paths:
        path = paths.popleft()
        source = path[-1][1]
        if unmet_quotas[source]:
            return path
        for supplier in suppliers[source]:
            if flows[supplier][source]:
                neighbors = [
                    neighbor
                    for neighbor in supplier
                    if neighbor not in visited and neighbor not in exhausted
                ]
                paths.extend([*path, (supplier, neighbor)] for neighbor in neighbors)
                visited.update(neighbors)
    exhausted.update(visited)
    return []


def _compute_source_sizes(supply: Mapping[SourcePattern, int]) -> dict[Source, int]:
    sizes: dict[Source, int] = defaultdict(int)
    for pattern, size in supply.items():
        for source in pattern:
            sizes[source] += size
    return {
        source: sizes[source]
        for source in sorted(sizes, key=lambda source: (source is None, source or ""))
    }


def _select_filler_documents(ordered_docs: DataFrame) -> DataFrame:
    """Return the offsets of the documents that fill the gap in each pattern's final pass.

    Greedily select the next documents that fit, or use the one spanning the cutoff if that is closer to the target.
    """
    cutoff = F.array_max("cuts") % F.greatest("pattern_size", F.lit(1))
    offset = F.col("before")
    size = F.col("size")
    candidates = ordered_docs.filter(
        (size > 0)
        & (offset + size > cutoff)
        & (offset < cutoff + _FILLER_LOOKAHEAD * F.col("longest"))
    )
    candidates_by_pattern = candidates.groupBy("pattern").agg(
        F.sort_array(F.collect_list(F.struct("before", "size"))).alias("next"),
        F.max(cutoff - offset).alias("gap"),
    )

    def add_if_fits(acc: Column, doc: Column) -> Column:
        offsets = F.array_append(acc["places"], doc["before"])
        updated_acc = F.struct(
            (acc["gap"] - doc["size"]).alias("gap"), offsets.alias("places")
        )
        return F.when(doc["size"] <= acc["gap"], updated_acc).otherwise(acc)

    def choose_closest_fit(acc: Column) -> Column:
        cutoff_doc = F.col("next")[0]
        overshoot = cutoff_doc["size"] - F.col("gap")
        return F.when(overshoot < acc["gap"], F.array(cutoff_doc["before"])).otherwise(
            acc["places"]
        )

    initial_acc = F.struct("gap", F.array().cast("array<bigint>").alias("places"))
    return candidates_by_pattern.select(
        "pattern",
        F.aggregate("next", initial_acc, add_if_fits, choose_closest_fit).alias(
            "fillers"
        ),
    )


def _assign_passes_to_sources(ordered_docs: DataFrame, max_passes: int) -> DataFrame:
    """Assign each copy of a document to the source whose offset range contains the copy's midpoint."""
    size, end = F.col("size"), F.array_max("cuts")
    is_filler = F.coalesce(F.array_contains("fillers", F.col("before")), F.lit(False))
    pass_starts = F.transform(
        F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda i: i * F.col("pattern_size")
    )
    selected_starts = F.filter(
        pass_starts,
        lambda start: (size > 0)
        & ((start + F.col("before") + size <= end) | (is_filler & (start < end))),
    )
    midpoints = F.transform(
        selected_starts,
        lambda start: F.least(start + F.col("before") + F.expr("size div 2"), end - 1),
    )
    assigned_sources = F.transform(
        midpoints,
        lambda midpoint: F.get(
            "sources", F.size(F.filter("cuts", lambda cutoff: cutoff <= midpoint))
        ),
    )
    return ordered_docs.select(
        "doc_id",
        "sources",
        "size",
        F.size(selected_starts).alias("copies"),
        assigned_sources.alias("credited"),
    )
