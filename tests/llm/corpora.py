"""Small synthetic test corpora and pure-Python reference helpers for text processing."""

import os
import random
import re

from tokenizers import Tokenizer

from tests.support import create_df
from tierlake.llm.words import STOP_WORDS

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "shard",
    "lane",
    "score",
    "count",
    "n_words",
    "kept",
    "copies",
    "size",
    "row",
    "pattern",
    "a.b",
)
CORPUS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, "
    + ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
)


def generate_text(seed, n_words, vocab_size=5000):
    """Generate random sentences from stop words and synthetic words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(STOP_WORDS[:20])
            if rng.random() < 0.3
            else f"wo{rng.randrange(vocab_size)}"
        )
        for _ in range(n_words)
    ]
    return " ".join(
        word + ".\n" * (i % 14 == 13) for i, word in enumerate(words)
    ).replace("\n ", "\n")


def edited(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    words = split_on_whitespace(text)
    for i in random.Random(seed).sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE\n\nÉé ü   中文 😀\x00 <|endoftext|>  it's   done \n",
    "same\nsame\n \n \nSame\nsame",
    "ha " * 90,
    "x" * 70_000 + " " + generate_text(1, 40),
    generate_text(2, 12_000),
    generate_text(3, 80),
    generate_text(3, 80),
]


def make_edge_case_rows():
    """Return edge-case rows with unsorted ids, a duplicate row, a null id and some null sources."""
    ids = [5, -3, 1 << 62, 0, 17, 4, 9, 2, 30, 11, 12]
    rows = [
        (doc_id, text, [None, "a", "B"][i % 3])
        for i, (doc_id, text) in enumerate(zip(ids, EDGE_CASE_TEXTS))
    ]
    return [
        *rows,
        (40, generate_text(4, 60), "a"),
        (40, generate_text(4, 60), "a"),
        (None, generate_text(5, 70), None),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, adding ``CONFLICTING_COLUMNS``."""
    rows_with_source = ((*row, "web")[:3] for row in rows)
    full_rows = [
        (doc_id, text, None, source, len(text or ""), *CONFLICTING_COLUMNS)
        for doc_id, text, source in rows_with_source
    ]
    return create_df(spark, full_rows, CORPUS_SCHEMA, partitions)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_encoder(name, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]
