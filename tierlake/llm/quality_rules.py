"""Rule-based quality filtering that compiles a set of thresholds into a single Spark projection.

Only built-in functions are used, so there is no shuffle and no Python on the executors. The
default thresholds follow Rae et al., "Scaling Language Models" (2021), relaxed for
multilingual text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.words import STOP_WORDS, WORD_CHAR_PATTERN, let, split_words

SYMBOLS = "#*$%&|<>"
BULLETS = ("- ", "* ", "• ")
REPEAT_NGRAM_SIZE = 3

# Metrics available to rules, as (numerator, denominator). A denominator of None means a raw count.
# A ratio with a zero denominator evaluates to 0.
METRICS = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


class Rule(NamedTuple):
    """Inclusive bounds on a metric; ``None`` means unbounded."""

    measure: str
    minimum: float | None = None
    maximum: float | None = None


DEFAULT_RULES = (
    Rule("words", minimum=50),
    Rule("word_length", 2, 12),
    Rule("symbols_per_word", maximum=0.1),
    Rule("stop_word_share", minimum=0.04),
    Rule("repeated_word_share", maximum=0.5),
    Rule("duplicate_line_share", maximum=0.5),
    Rule("bullet_line_share", maximum=0.9),
    Rule("ellipsis_line_share", maximum=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``counts`` struct, a ``failed_rules`` array, and a ``kept`` flag that is true if no rule failed.

    Null or empty text has counts of 0 and fails any minimum. Long texts are not truncated.
    Rows are evaluated independently, so duplicate rows get the same result and empty input gives empty output.
    Existing columns with one of the three output names are overwritten; all others pass through.
    """
    unknown_metrics = {rule.measure for rule in rules} - set(METRICS)
    if unknown_metrics:
        raise ValueError(
            f"unknown measures {sorted(unknown_metrics)}; choose from {sorted(METRICS)}"
        )

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(_violates_rule(rule, counts), rule.measure) for rule in rules)
        ).cast("array<string>")
        return F.struct(
            counts.alias("counts"),
            F.filter(violations, lambda name: name.isNotNull()).alias("failed_rules"),
        )

    # Evaluate all rules in one expression, or a downstream filter on ``kept`` would recompute the counts per rule.
    evaluated_df = docs.withColumn(
        "counts", let(text_counts(F.col("text"), stop_words), evaluate_rules)
    )
    counts = F.col("counts")["counts"]
    failed_rules = F.col("counts")["failed_rules"]
    return evaluated_df.withColumns(
        {
            "counts": counts,
            "failed_rules": failed_rules,
            "kept": F.size(failed_rules) == 0,
        }
    )


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by the rule metrics. Lines without a word are ignored."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(2)).isin(*BULLETS)
                )
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in count_exprs.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_CHAR_PATTERN)
    )
    return let(
        split_words(text),
        lambda words: let(lines_with_words, lambda lines: build_counts(words, lines)),
    )


def _violates_rule(rule: Rule, counts: Column) -> Column:
    numerator, denominator = METRICS[rule.measure]
    value = (
        counts[numerator]
        if denominator is None
        else counts[numerator] / F.greatest(counts[denominator], F.lit(1))
    )
    is_violated = F.lit(False)
    if rule.minimum is not None:
        is_violated |= value < rule.minimum
    if rule.maximum is not None:
        is_violated |= value > rule.maximum
    return is_violated


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once in the text.

    Candidates are found cheaply by sorting integers that pack each n-gram's hash (high bits) and position
    (low bits). Only those candidates are then compared by text, so the count is exact despite hash collisions.
    """
    position_mask = (1 << 32) - 1

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start.cast("int"), REPEAT_NGRAM_SIZE)

    def count_covered_words(starts: Column) -> Column:
        positions = (
            F.transform(starts, _make_adder(offset))
            for offset in range(REPEAT_NGRAM_SIZE)
        )
        return F.size(F.array_distinct(F.concat(*positions)))

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_NGRAM_SIZE + 1)
    packed_hashes = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(get_ngram(start)).cast("bigint"), 32) + start,
    )
    candidates = _filter_duplicates_by_key(
        packed_hashes, lambda item: F.shiftright(item, 32)
    )
    candidate_ngrams = F.transform(
        F.transform(candidates, lambda item: item.bitwiseAND(position_mask)),
        lambda start: F.struct(
            F.array_join(get_ngram(start), " ").alias("words"), start.alias("first")
        ),
    )
    duplicates = _filter_duplicates_by_key(candidate_ngrams, lambda item: item["words"])
    return F.when(
        F.size(words) > REPEAT_NGRAM_SIZE, let(duplicates["first"], count_covered_words)
    ).otherwise(0)


def _filter_duplicates_by_key(
    items: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the ``items`` whose key occurs more than once. ``key_fn`` must extract their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: (key_fn(x) == key_fn(F.get(sorted_items, i - 1)))
            | (key_fn(x) == key_fn(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), keep_duplicates)


def _make_adder(offset: int) -> Callable[[Column], Column]:
    return lambda value: value + offset
