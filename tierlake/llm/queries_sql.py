"""DuckDB equivalents of the queries expressible in SQL. They compare all n-grams and pairs by brute force."""

from tierlake.llm.quality_rules import BULLETS, SYMBOLS
from tierlake.llm.search import TERM_CHAR_PATTERN
from tierlake.llm.words import STOP_WORDS, WORD_CHAR_PATTERN

_LOWERED = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_STOP_WORDS = sorted(
    {
        variant
        for word in STOP_WORDS
        for variant in (word, word.capitalize(), word.upper())
    }
)


def _words(text: str = "text") -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{WORD_CHAR_PATTERN}+')"


def _build_ngrams_sql(width: int) -> str:
    """Build a subquery over ``texts`` of each ``width``-word n-gram (``phrase``) and its start position (``first``)."""
    return f"""(
    SELECT doc_id, unnest(firsts) AS first,
           unnest(list_transform(firsts, lambda n: array_to_string(words[n:n + {width - 1}], ' '))) AS phrase
    FROM (SELECT *, range(1, len(words) - {width - 2}) AS firsts FROM texts))"""


REPEATED_PASSAGE_REMOVAL = f"""
WITH texts AS (SELECT doc_id, {_words()} AS words FROM documents),
repeated AS (SELECT * FROM {_build_ngrams_sql(35)} QUALIFY count(*) OVER (PARTITION BY phrase) > 1),
covered AS (SELECT DISTINCT doc_id, unnest(range(first, first + 35)) AS place FROM repeated),
remaining AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN remaining USING (doc_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_words(_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT doc_id, phrase FROM {_build_ngrams_sql(3)}
    UNION SELECT doc_id, array_to_string(words, ' ') FROM texts WHERE len(words) IN (1, 2)),
sizes AS (SELECT doc_id, count(phrase) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (phrase) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.size + y.size - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

RULE_VERDICTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, {_words()} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '{WORD_CHAR_PATTERN}')) AS lines
    FROM documents),
repeated AS (SELECT * FROM {_build_ngrams_sql(3)} QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(first, first + 3)) AS place FROM repeated) GROUP BY doc_id),
counted AS (
    SELECT *, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
           len(regexp_extract_all(text, '[{SYMBOLS}]')) AS n_symbols,
           len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
           coalesce(n, 0) AS n_repeat_words, greatest(len(words), 1) AS per_word, greatest(len(lines), 1) AS per_line
    FROM texts LEFT JOIN covered USING (doc_id)),
judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'words' END,
        CASE WHEN word_chars / per_word NOT BETWEEN 2 AND 12 THEN 'word_length' END,
        CASE WHEN n_symbols / per_word > 0.1 THEN 'symbols_per_word' END,
        CASE WHEN len(list_filter(words, lambda w: w IN {_STOP_WORDS})) / per_word < 0.04 THEN 'stop_word_share' END,
        CASE WHEN n_repeat_words / per_word > 0.5 THEN 'repeated_word_share' END,
        CASE WHEN n_dup_lines / per_line > 0.5 THEN 'duplicate_line_share' END,
        CASE WHEN len(list_filter(lines, lambda l: left(ltrim(l, ' '), 2) IN {BULLETS})) / per_line > 0.9
             THEN 'bullet_line_share' END,
        CASE WHEN len(list_filter(lines, lambda l: ends_with(l, '...') OR ends_with(l, '…'))) / per_line > 0.3
             THEN 'ellipsis_line_share' END) AS failed_rules
    FROM counted)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules = '' AS kept, failed_rules
FROM judged
"""

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf
    FROM (SELECT doc_id, unnest(regexp_extract_all({_LOWERED}, '{TERM_CHAR_PATTERN}+')) AS term FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS length FROM postings GROUP BY doc_id),
corpus AS (SELECT count(*) AS n, sum(length)::BIGINT AS total FROM lengths),
weights AS (
    SELECT term, floor(1000 * ln((2 * n + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, n),
scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * length * n // total))))::BIGINT AS score
    FROM (SELECT item_id, unnest(regexp_extract_all({_LOWERED}, '{TERM_CHAR_PATTERN}+')) AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
