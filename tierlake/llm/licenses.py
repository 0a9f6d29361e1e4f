"""Detect each file's license from its own notice, falling back to the nearest license file up the directory tree.

Lines, paragraphs and whole license files are matched against templates by cosine similarity of sparse
TF-IDF vectors over unigrams and bigrams. Two prefilters prune most passages without false negatives: a
passage must contain at least one *prefilter term*, without which no template can reach the threshold, and
enough of its weight must fall on terms in the template vocabulary. The remaining passages are deduplicated
and scored row by row against an inverted index of the templates. Each directory is then resolved to its
nearest licensed ancestor with a join on path prefixes.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.frames import create_local_df
from tierlake.functions.columns import named
from tierlake.llm.license_templates import PROPRIETARY, TEMPLATES
from tierlake.llm.words import let
from tierlake.scratch import materialize

THRESHOLD = 0.6

# Assigned to a license file that matches no template. It still overrides licenses in parent directories.
UNKNOWN = "NOASSERTION"

# Matches names such as LICENSE-APACHE-2.0, MIT-LICENSE.txt or COPYING.LESSER, but not source files such as license.py.
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)([a-z0-9]+[-_])?((un)?licen[cs]e|copying)[0-9]?([-_][a-z0-9+]+|\.[0-9]+)*"
    r"(\.(apache|bsd|isc|lesser|lib|mit|mpl|[al]?gpl)(-?v?[0-9]+(\.[0-9]+)*)?)?(\.(txt|text|md|markdown|rst))?\z"
)
_VERSION_AFFIX_PATTERN = r"v(?<=\bv)(?=\d)|\.(?<=\d\.)0\b"
_RESULT_COLUMNS = ("license", "score", "origin", "license_file")

# Floating-point tolerance for the similarity bounds.
_EPSILON = 1e-6

# Upper bound on tf ** 2 / count, where tf is the sublinear term frequency 1 + ln(count).
_SQUARED_TF_PER_COUNT = 1.48


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Detect licenses from ``path`` and ``text``, replacing ``text`` with the result columns.

    The result columns are ``license``, ``score``, ``origin`` and ``license_file``. ``origin`` is ``own``
    if a notice anywhere in the text has a cosine similarity of at least ``threshold`` with one of
    ``templates``, or ``inherited`` if the license comes from ``license_file``. Otherwise all four are null.
    Among multiple matches, a license grant takes precedence over "All rights reserved", then the highest
    score, then the name that sorts last. A license with no template may be misclassified as a similar one.

    Null or empty text has no notice, long text is scanned in full, and a null path has no directory.
    Duplicate rows and paths are classified independently. Empty input gives empty output. Other columns
    pass through unless their names collide with the result columns.
    """
    index = _index(files.sparkSession, templates)
    may_match = _build_prefilter(index, len(templates), threshold)
    path = F.col("path").cast("string")
    text = F.col("text").cast("string")
    passthrough_cols = [
        name for name in files.columns if name.lower() not in ("text", *_RESULT_COLUMNS)
    ]
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), path), "/+", "/")
    scanned = materialize(
        files.select(
            F.monotonically_increasing_id().alias("file"),
            F.struct(
                *(
                    named(name).alias(f"column_{i}")
                    for i, name in enumerate(passthrough_cols)
                )
            ).alias("given"),
            path.alias("path"),
            F.regexp_replace(normalized_path, r"[^/]*\z", "").alias("directory"),
            is_license_file.alias("is_license_file"),
            _extract_passages(text, is_license_file, may_match).alias("passages"),
        )
    )
    passages = scanned.select(
        "file", F.explode("passages").alias("passage")
    ).withColumn("digest", F.md5("passage"))
    matches = materialize(
        _find_best_matches(
            passages.dropDuplicates(["digest"]), index, len(templates), threshold
        )
    )
    file_matches = passages.select("file", "digest").join(matches.dropna(), "digest")
    file_matches = file_matches.groupBy("file").agg(F.max("match").alias("own"))
    unknown_match = F.when(
        F.col("is_license_file"), _match_struct(F.lit(UNKNOWN), F.lit(0.0))
    )
    classified = materialize(
        scanned.drop("passages")
        .join(file_matches, "file", "left")
        .withColumn("own", F.coalesce("own", unknown_match))
    )

    has_own_license = F.col("own").isNotNull()
    match = F.when(has_own_license, F.col("own")).otherwise(F.col("above.own"))
    return classified.join(
        materialize(_find_nearest_license_files(classified)), "directory", "left"
    ).select(
        *(
            F.col("given")[f"column_{i}"].alias(name)
            for i, name in enumerate(passthrough_cols)
        ),
        match["license"].alias("license"),
        match["score"].alias("score"),
        F.when(has_own_license, "own")
        .when(F.col("above").isNotNull(), "inherited")
        .alias("origin"),
        F.when(~has_own_license, F.col("above.path")).alias("license_file"),
    )


def _index(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """Build the templates' L2-normalized TF-IDF vectors, with one row per ``template`` and ``term``.

    ``expected`` is the term's weight and ``holders`` is its document frequency.
    """
    rows = [((i, name), text) for i, (name, text) in enumerate(templates)]
    templates_df = create_local_df(
        spark, rows, "template struct<place: int, license: string>, passage string"
    )
    terms = _compute_term_frequencies(templates_df, "template").withColumn(
        "holders", F.count("*").over(Window.partitionBy("term"))
    )
    return materialize(
        _compute_unit_vectors(terms, "template", len(templates)).withColumnRenamed(
            "weight", "expected"
        )
    )


def _select_prefilter_terms(entries: Sequence[Row], threshold: float) -> set[str]:
    """Select terms such that every matching passage contains at least one.

    The norm of each template's remaining terms is too small to reach the threshold.
    """
    vectors = defaultdict(dict)
    prefilter_terms = set()
    for template, term, weight in entries:
        vectors[template][term] = weight**2
    for _, squared_weights in sorted(vectors.items()):
        # Select the longest terms first, since they are rare in unrelated text.
        remaining_terms = sorted(
            squared_weights.keys() - prefilter_terms, key=lambda term: (len(term), term)
        )
        remaining_squared_norm = sum(map(squared_weights.get, remaining_terms))
        while remaining_terms and remaining_squared_norm >= threshold**2 - _EPSILON:
            remaining_squared_norm -= squared_weights[remaining_terms[-1]]
            prefilter_terms.add(remaining_terms.pop())
    return prefilter_terms


def _build_prefilter(
    index: DataFrame, n_templates: int, threshold: float
) -> Callable[[Column], Column]:
    """Build a predicate on a passage's terms that has no false negatives and needs no shuffle.

    Cosine similarity is at most the norm of the passage's unit vector restricted to the template vocabulary.
    That norm is bounded by giving each in-vocabulary term its maximum possible weight.
    """
    entries = index.select("template", "term", "expected").collect()
    prefilter_terms = sorted(_select_prefilter_terms(entries, threshold))
    vocabulary = sorted({entry.term for entry in entries})
    max_squared_weight = (
        _SQUARED_TF_PER_COUNT * (_idf(n_templates, 1) / _idf(n_templates, 0)) ** 2
    )
    min_squared_score = threshold**2 - _EPSILON

    def may_match(terms: Column) -> Column:
        def can_reach_threshold(unknown_terms: Column) -> Column:
            known_weight_bound = (
                F.size(terms) - F.size(unknown_terms)
            ) * max_squared_weight
            return (
                known_weight_bound * (1 - min_squared_score)
                >= F.size(F.array_distinct(unknown_terms)) * min_squared_score
            )

        has_prefilter_term = F.exists(terms, lambda term: term.isin(prefilter_terms))
        return has_prefilter_term & let(
            F.filter(terms, lambda term: ~term.isin(vocabulary)), can_reach_threshold
        )

    return may_match


def _extract_passages(
    text: Column, is_license_file: Column, may_match: Callable[[Column], Column]
) -> Column:
    """Return the lines and paragraphs that pass the prefilter, plus the full text of a license file.

    A line containing only comment markers counts as blank.
    """
    passages = F.array_union(F.split(text, "\n"), F.split(text, r"\n[ \t\r#*/;-]*\n"))
    full_text = F.filter(F.array(text), lambda _: is_license_file)
    return F.array_union(
        F.filter(passages, lambda passage: let(_extract_terms(passage), may_match)),
        full_text,
    )


def _idf(n_templates: int, doc_freq: Column | int) -> Column:
    """Return the smoothed IDF. Out-of-vocabulary terms weigh the most, so unrelated words lower the similarity."""
    return F.log((n_templates + 1) / (F.lit(doc_freq) + 0.5))


def _extract_terms(passage: Column) -> Column:
    """Tokenize a passage into lowercase unigrams and bigrams. Versions "2.0" and "v2" both normalize to "2"."""

    def append_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    normalized = F.regexp_replace(
        F.replace(F.lower(passage), F.lit("licenc"), F.lit("licens")),
        _VERSION_AFFIX_PATTERN,
        "",
    )
    return let(
        F.regexp_extract_all(normalized, F.lit(r"\p{L}+|\d+(?:\.\d+)*+"), 0),
        append_bigrams,
    )


def _compute_term_frequencies(passages: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` for each ``key`` and ``term``."""
    terms = passages.repartition(key).select(
        key, F.explode(_extract_terms(F.col("passage"))).alias("term")
    )
    return terms.groupBy(key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _compute_unit_vectors(terms: DataFrame, key: str, n_templates: int) -> DataFrame:
    weight = F.col("tf") * _idf(n_templates, F.coalesce("holders", F.lit(0)))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(key)))
    return terms.select(key, "term", "holders", (weight / norm).alias("weight"))


def _find_best_matches(
    passages: DataFrame, index: DataFrame, n_templates: int, threshold: float
) -> DataFrame:
    """Return the best ``match``, or null, for each passage ``digest`` without exploding its terms into rows."""
    entries = index.select(
        "term", _idf(n_templates, F.col("holders")), "template", "expected"
    ).collect()
    idf, postings = {}, defaultdict(list)
    for term, term_idf, template, template_weight in entries:
        idf[term] = term_idf
        postings[term].append((tuple(template), template_weight))

    def compute_similarities(
        terms: list[str] | None, unknown_idf: float
    ) -> list[tuple[str, float]]:
        weights = {
            term: (1 + math.log(n)) * idf.get(term, unknown_idf)
            for term, n in Counter(terms).items()
        }
        norm = math.hypot(*weights.values())
        scores = defaultdict(float)
        for term, weight in weights.items():
            for template, template_weight in postings.get(term, ()):
                scores[template] += weight / norm * template_weight
        return [
            (name, score)
            for (_, name), score in scores.items()
            if score >= threshold - _EPSILON
        ]

    similarity_udf = F.udf(
        compute_similarities,
        "array<struct<license: string, score: double>>",
        useArrow=False,
    )
    # Spark cannot pass nested lambda expressions to a Python UDF, so materialize the terms first.
    tokenized = materialize(
        passages.select("digest", _extract_terms(F.col("passage")).alias("terms"))
    )
    scored = tokenized.select(
        "digest", similarity_udf("terms", _idf(n_templates, 0)).alias("near")
    )
    rounded_matches = F.transform(
        "near", lambda m: _match_struct(m["license"], F.round(m["score"], 9))
    )
    return scored.select(
        "digest",
        F.array_max(F.filter(rounded_matches, lambda m: m["score"] >= threshold)).alias(
            "match"
        ),
    )


def _match_struct(name: Column, score: Column) -> Column:
    """Build a match struct with fields ordered so that the maximum is the best match."""
    return F.struct(
        (~name.isin(PROPRIETARY, UNKNOWN)).alias("grants"),
        score.alias("score"),
        name.alias("license"),
    )


def _find_nearest_license_files(files: DataFrame) -> DataFrame:
    """Return the nearest license file at or above each ``directory`` as ``above``, breaking ties by best match."""
    grouped_licenses = files.filter("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    directory_licenses = materialize(
        grouped_licenses.agg(F.max(F.struct("own", "path")).alias("declared"))
    )
    depths = F.sequence(F.lit(1), F.size(F.split("directory", "/")) - 1)
    slash = F.lit("/")
    prefixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("directory"), slash, depth
        ),
    )
    ancestors = F.transform(prefixes, lambda prefix: F.concat(prefix, slash))
    directory_ancestors = (
        files.select("directory")
        .distinct()
        .select("directory", F.posexplode(ancestors).alias("depth", "ancestor"))
    )
    return (
        directory_ancestors.join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(F.max_by("declared", "depth").alias("above"))
    )
