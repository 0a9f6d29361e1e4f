"""FracMinHash document fingerprints, which sample a fixed fraction of all shingle hashes.

Sampling depends only on a shingle's hash. As a result, a fingerprint grows with its text, the
fingerprint of a collection is the union of its members' fingerprints, and containment between
fingerprints estimates containment between texts, even if their sizes differ widely. See Irber
et al., "Lightweight compositional analysis of metagenomes with FracMinHash" (2022).

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.functions.columns import named
from tierlake.llm.cluster import unique_column_name
from tierlake.llm.words import let, split_words

SHINGLE_WORDS = 5
SAMPLE_FRACTION = 1 / 8

_MAX_HASH = (1 << 63) - 1


def fingerprint(
    text: Column, shingle_size: int = SHINGLE_WORDS, fraction: float = SAMPLE_FRACTION
) -> Column:
    """Return the lowercased text's sorted, distinct shingle hashes in the lowest ``fraction`` of the hash range.

    Text with fewer than ``shingle_size`` words forms a single shingle. The fingerprint is empty for
    null text or text without words, and may be empty for short text; use a ``fraction`` of 1 to
    distinguish all texts. Long texts are never truncated.
    """

    def hash_shingles(word_hashes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(word_hashes) - shingle_size + 1, F.lit(1))
        )
        hashes = F.transform(
            starts,
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(word_hashes, start, shingle_size)), 1
            ),
        )
        return F.when(F.size(word_hashes) > 0, hashes).otherwise(
            F.array().cast("array<bigint>")
        )

    hashes = let(
        F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word)),
        hash_shingles,
    )
    return F.sort_array(
        F.array_distinct(
            F.filter(hashes, lambda value: value <= _hash_threshold(fraction))
        )
    )


def with_fingerprint(
    docs_df: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    fraction: float = SAMPLE_FRACTION,
) -> DataFrame:
    """Add or replace the ``fingerprint`` column.

    Other columns, duplicate rows and null ids are preserved. Empty input produces empty output.
    """
    return docs_df.withColumn(
        "fingerprint", fingerprint(F.col("text").cast("string"), shingle_size, fraction)
    )


def containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``, given their fingerprints.

    Returns null if ``query`` is empty, since containment cannot be estimated.
    """
    return F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))


def merge(left: Column, right: Column) -> Column:
    """Return the sorted union of two fingerprints."""
    return F.sort_array(F.array_union(left, right))


def fingerprint_to_hex(hashes: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal values."""
    return F.lower(F.array_join(F.transform(hashes, lambda value: F.hex(value)), " "))


def merge_fingerprints_by_group(
    docs_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Merge ``fingerprint`` by group, returning one row per ``hash`` since a group may be too large for an array.

    Null is a valid group key. Groups with only null or empty fingerprints produce no rows. If a
    grouping column is named ``hash``, the new column gets an underscore suffix.
    """
    return docs_df.select(
        *map(named, group_cols),
        F.explode("fingerprint").alias(unique_column_name(docs_df, "hash")),
    ).distinct()


def _hash_threshold(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("the fraction must be above 0 and at most 1")
    return min(int(fraction * _MAX_HASH), _MAX_HASH)
