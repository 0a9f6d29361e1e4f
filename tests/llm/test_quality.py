"""Tests for the quality rules against reference counts, and for the classifier's held-out accuracy."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, create_df, get_executed_plan, rows_of
from tierlake.llm import queries
from tierlake.llm.boosting import fit_forest
from tierlake.llm.quality_model import (
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from tierlake.llm.quality_rules import Rule, apply_quality_rules
from tierlake.llm.words import STOP_WORDS

# Synthetic, deliberately corrupted texts, keyed by the rule each should fail.
LOW_QUALITY_TEXTS = {
    "symbols_per_word": generate_text(1, 200).replace(" ", "### "),
    "repeated_word_share": " ".join([generate_text(2, 30)] * 6),
    "stop_word_share": " ".join(f"item{i}" for i in range(200)),
    "bullet_line_share": "- " + generate_text(3, 200).replace("\n", "\n- "),
    "words": generate_text(4, 49),
}


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_without_udf_shuffle_or_explode(spark):
    rng = random.Random(1)
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, " ".join(rng.choices(["a", "b", "A", "<b>\n"], k=n)))
            for n in range(40)
        ),
    ]
    result_df = apply_quality_rules(documents(spark, rows, partitions=1))
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert_rows_equal(
        result_df.select("doc_id", *(f"counts.{name}" for name in count_fields)),
        [(r[0], *reference_counts(r[1])) for r in rows],
    )
    assert not any(
        operator in get_executed_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange", "Generate")
    )


def test_plan_computes_counts_once_without_filter_and_twice_with_filter(
    spark, data_root
):
    def count_evaluations(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("[#*$%&|<>]")

    result_df = queries.rule_verdicts(spark, str(data_root / "sf0.001"))
    assert (
        count_evaluations(result_df),
        count_evaluations(result_df.filter("kept")),
    ) == (1, 2)


def test_low_quality_texts_fail_expected_rules_and_prose_passes(spark):
    rows = [
        *((0, text, rule) for rule, text in LOW_QUALITY_TEXTS.items()),
        (0, generate_text(4, 50), None),
        (0, None, "words"),
    ]
    for row in apply_quality_rules(documents(spark, rows)).collect():
        assert row.kept == (row.source is None) and (
            row.kept or row.source in row.failed_rules
        )


def test_supports_custom_rules(spark):
    docs_df = documents(spark, [(1, "a b"), (2, "a b c")])
    assert rows_of(
        apply_quality_rules(docs_df, [Rule("words", 1, 2)]), "doc_id", "kept"
    ) == [(1, True), (2, False)]
    assert apply_quality_rules(docs_df, []).filter("kept").count() == 2
    assert apply_quality_rules(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(docs_df, [Rule("beauty")])


def test_forest_learns_feature_interaction_and_matches_manual_traversal():
    rows = np.random.default_rng(0).random((4000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    forest = fit_forest(rows[:3000], labels[:3000], trees=30, depth=3, rate=0.3)
    assert np.mean((forest.predict(rows[3000:]) > 0.5) == labels[3000:]) > 0.97
    margin = forest.prior
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if rows[0, features[node]] > thresholds[node] else 1)
        margin += leaves[node - len(features)]
    assert forest.predict(rows[:1])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_accuracy_on_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(queries.read_labels(spark, data_dir), "doc_id")
    )
    confusion_matrix = Counter(rows_of(held_out_df, "quality", "predicted"))
    assert (
        confusion_matrix[1, 1] > 50 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 5 * confusion_matrix[0, 1]
    )


def test_classifier_handles_edge_case_rows_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (100 + n, generate_text(n, 80).replace(" ", "$$$ " if n % 2 else " "))
            for n in range(40)
        ),
    ]
    labels = [
        *((100 + n, 1 - n % 2) for n in range(40)),
        (5, None),
        (None, 1),
        (40, 1),
        (40, 0),
        (999, 1),
        (-3, 0),
    ]
    docs_df = documents(spark, rows)
    scored = score_quality(
        docs_df,
        fit_quality_model(
            docs_df, create_df(spark, labels, "doc_id bigint, quality int")
        ),
    ).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.shard == "shard" for row in scored
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in scored
        if 100 <= (row.doc_id or 0) < 140
    )
    assert len({row.score for row in scored if not row.text}) == 1


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, make_edge_case_rows())
    empty_labels_df = create_df(spark, [], "doc_id bigint, quality int")
    model = fit_quality_model(documents(spark, []), empty_labels_df)
    assert set(rows_of(score_quality(docs_df, model), "score")) == {(0.5,)}
    assert score_quality(documents(spark, []), model).count() == 0


def reference_statistics(text):
    def safe_divide(numerator, denominator):
        return numerator / max(denominator, 1)

    words = split_on_whitespace(text)
    lines = [
        tuple(split_on_whitespace(line))
        for line in (text or "").split("\n")
        if split_on_whitespace(line)
    ]
    word_bytes = "".join(words).encode()
    num_words = len(words)
    byte_classes = [
        range(65, 91),
        b"0123456789",
        b"#*$%&<>@^~=+_\\{}[]",
        b"|/",
        b".",
        b",;:",
        b"!?",
        range(128, 256),
    ]
    return [
        num_words,
        len(lines),
        safe_divide(len(word_bytes), num_words),
        safe_divide(num_words, len(lines)),
        safe_divide(
            sum(
                word in {*STOP_WORDS, *map(str.capitalize, STOP_WORDS)}
                for word in words
            ),
            num_words,
        ),
        safe_divide(sum(len(word.encode()) > 16 for word in words), num_words),
        safe_divide(
            sum(word == previous for word, previous in zip(words[1:], words)), num_words
        ),
        safe_divide(len(set(words)), num_words),
        safe_divide(len(set(zip(words, words[1:], words[2:]))), num_words - 2),
        safe_divide(len(set(lines)), len(lines)),
        safe_divide(sum(line[-1][-1] in '.!?"' for line in lines), len(lines)),
        *(
            safe_divide(sum(byte in byte_class for byte in word_bytes), len(word_bytes))
            for byte_class in byte_classes
        ),
    ]


def test_text_features_match_reference_statistics():
    texts = [
        *(row[1] for row in make_edge_case_rows()),
        *LOW_QUALITY_TEXTS.values(),
        "What?! A|B, c/d: 42.\nThe end!",
    ]
    assert extract_text_features(pa.array(texts)) == pytest.approx(
        np.array([reference_statistics(text) for text in texts])
    )


def test_split_maximizes_gain_and_breaks_ties_by_lowest_feature_index():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 9, (400, 3)).astype(float)[:, [0, 1, 2, 1]]
    labels = (rows[:, 1] + rng.normal(0, 2, 400) > 5).astype(float)
    forest = fit_forest(rows, labels, trees=1, depth=1, rate=1)
    prior_prob = 1 / (1 + np.exp(-forest.prior))

    def compute_gain(left_mask):
        sides = labels[left_mask], labels[~left_mask]
        return sum(
            (prior_prob - side).sum() ** 2
            / (prior_prob * (1 - prior_prob) * len(side) + 1)
            for side in sides
        )

    splits = [(feature, threshold) for feature in range(4) for threshold in range(8)]
    feature, threshold = max(
        splits, key=lambda split: compute_gain(rows[:, split[0]] <= split[1])
    )
    assert (forest.features[0, 0], int(forest.thresholds[0, 0])) == (
        feature,
        threshold,
    ) and feature == 1
