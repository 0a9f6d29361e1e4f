"""Tests for the recurrent language model: gradient checks, probability normalization and held-out likelihood."""

import math
from collections import Counter
from string import printable

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_on_whitespace,
)
from tests.support import assert_rows_equal
from tierlake.llm import queries
from tierlake.llm.language_model import (
    score_documents,
    compute_token_keys,
    train_language_model,
)
from tierlake.llm.recurrent import END, NUM_UNITS, Network, Trainer


def make_random_network():
    return Network(4, np.random.default_rng(0).normal(0, 0.5, len(Network(4).weights)))


def test_gradient_matches_finite_differences():
    network = make_random_network()
    units = np.array([5, 900, 5, END, 33, 5, 64, END])
    gradient, _ = network.gradient(
        np.roll(units, 1)[:, None], units[:, None], np.zeros((4, 1))
    )

    def compute_loss(weights):
        return -Network(4, weights).log_probabilities(units, np.array([4, 4])).mean()

    for seed in range(5):
        direction = np.random.default_rng(seed).normal(0, 1e-5, len(gradient))
        central_difference = (
            compute_loss(network.weights + direction)
            - compute_loss(network.weights - direction)
        ) / 2
        assert gradient @ direction == pytest.approx(central_difference, rel=1e-4)


def test_next_unit_probabilities_sum_to_one():
    units = np.column_stack(
        [np.full(NUM_UNITS, 7), np.arange(NUM_UNITS), np.full(NUM_UNITS, END)]
    ).ravel()
    assert np.exp(
        make_random_network().log_probabilities(units, np.full(NUM_UNITS, 3))[1::3]
    ).sum() == pytest.approx(1)


def test_hidden_state_persists_within_and_resets_between_documents():
    network = make_random_network()
    rng = np.random.default_rng(1)
    sequences = [
        np.append(rng.integers(1, NUM_UNITS, length), END)
        for length in (700, 0, 40, *[3] * 500)
    ]
    batch_log_probs = network.log_probabilities(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    states = network._run(np.roll(sequences[0], 1)[:, None], np.zeros((4, 1)))
    assert batch_log_probs[:701] == pytest.approx(
        network._predict(states[:, :, 0], sequences[0])[0]
    )
    assert batch_log_probs[702:743] == pytest.approx(
        network.log_probabilities(sequences[2], np.array([41]))
    )


def test_training_learns_dependency_requiring_hidden_state():
    # The unit after unit 1 always repeats the unit before it.
    first_units = np.random.default_rng(0).choice([40, 80], 4000)
    units = np.column_stack(
        [first_units, np.full(4000, 1), first_units, np.full(4000, END)]
    ).ravel()
    trainer = Trainer(
        Network.initial(8, np.bincount(units, minlength=NUM_UNITS) + 0.1, 0), 0.05
    )
    for _ in range(8):
        trainer.learn(units)
    assert (
        np.exp(trainer.network.log_probabilities(units, np.full(4000, 4))[2::4]).min()
        > 0.9
    )


def test_counts_are_exact_whether_broadcast_or_joined(spark):
    train_rows = make_edge_case_rows()
    eval_rows = [*make_edge_case_rows(), (77, f"ONE unseen {generate_text(9, 50)}")]
    counts = Counter(
        token
        for row in train_rows
        for token in [*split_on_whitespace(lowercase_ascii(row[1])), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for row in eval_rows:
        token_counts = [
            counts[token]
            for token in [*split_on_whitespace(lowercase_ascii(row[1])), None]
        ]
        expected.append(
            (
                row[0],
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(
                    math.log10((count + 0.1) / smoothed_total) for count in token_counts
                ),
            )
        )
    scores = []
    for broadcast_limit in (10**6, 10):
        model = train_language_model(
            documents(spark, train_rows), slices=1, broadcast_words=broadcast_limit
        )
        scored_df = score_documents(documents(spark, eval_rows), model)
        assert (
            model.n_tokens == counts.total()
            and model.common.num_rows <= broadcast_limit
        )
        assert_rows_equal(scored_df.drop("score"), expected)
        scores.append([row.score for row in scored_df.orderBy("doc_id").collect()])
    assert scores[0] == pytest.approx(scores[1], rel=1e-3) and max(scores[0]) < 0


def test_held_out_likelihood_exceeds_unigram_baseline(spark, data_root):
    held_out_df = queries.language_model_scores(
        spark, str(data_root / "sf0.01")
    ).filter("held_out")
    gain_per_token = held_out_df.agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert gain_per_token > 0.1


def test_model_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, 300)) for doc_id in range(100, 130)),
    ]
    input_dfs = documents(spark, rows, 1), documents(spark, rows[::-1], 7)
    first, second = (
        train_language_model(docs, slices=2, trainer_tokens=3000).network
        for docs in input_dfs
    )
    assert np.array_equal(first.weights, second.weights)


def test_word_probabilities_sum_to_one(spark):
    # Use more words than the network has units, so that most words share a unit.
    known_words = [f"{chr(97 + i % 26)}{chr(97 + i % 7)}{i}" for i in range(1500)]
    model = train_language_model(
        documents(spark, [(0, " ".join(known_words + known_words[:900]))]), slices=1
    )
    candidates = [
        f"{first}{second}?" for first in printable[:94] for second in printable[:94]
    ]
    unseen_by_bucket = dict(
        zip(compute_token_keys(pa.array(candidates))[0][::2] & 255, candidates)
    )
    texts = ["", *known_words, *unseen_by_bucket.values()]
    scores = [
        row.score
        for row in score_documents(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]

    # A one-word text is scored as the word followed by the end token, so divide out the end token's probability.
    keys, lengths = compute_token_keys(pa.array(texts[1:]))
    end_log_probs = model.network.log_probabilities(
        model.vocabulary.units(keys), lengths
    )[1::2]
    assert len(unseen_by_bucket) == 256
    assert 10 ** scores[0] + (
        10 ** np.array(scores[1:]) / np.exp(end_log_probs)
    ).sum() == pytest.approx(1, abs=1e-4)


def test_handles_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    row = score_documents(documents(spark, [(1, "a b")]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        pytest.approx(0),
    ) and -20 < row.score < 0
