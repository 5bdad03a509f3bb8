"""Quality filters based on how far a document's character and word distributions diverge from its language's.

All metrics are Spark SQL expressions computed per row, so document text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtlens.llm.columns import (
    WHITESPACE_CHAR_CLASS,
    let,
    empty_if_null,
    select_texts,
    exclude_doc_ids,
    split_on_whitespace,
)
from debtlens.llm.gather import store, materialize_with_cleanup
from debtlens.operators.ordering import top_per_group

# The other three character classes are whitespace, lowercase or caseless letters, and a catch-all.
_MARKED_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "punctuation": r""".,;:'"()\-""",
    "symbols": "#*$%&|<>",
}
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{M}"

_REPEAT_WINDOW = 8

# A window's position is packed into this many bits below its hash. Packed longs sort much faster than structs.
_PLACE_BITS = 32

# A word is a heavy-hitter candidate if its sampled frequency reaches a fraction of its language's highest.
# Other words are counted in hash buckets, far more than a document has words. These settings affect only performance.
_PREVIEW_SHARE = 0.01
_LIKELY_SHARE = 0.05
_MAX_LIKELY = 1 << 16
_BUCKETS = 1 << 13


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filters.

    Distances are base-2 Jensen-Shannon distances, from 0 to 1. Short texts have more sampling noise, so each
    squared threshold is increased by ``noise_allowance`` times the divergence expected at the text's length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.16
    max_word_distance: float = 0.25
    noise_allowance: float = 4.0
    common_words: int = 24
    min_words_to_compare: int = 50
    min_reference_documents: int = 10


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag for each row of ``doc_id``, ``text`` and ``lang``.

    ``base_failed`` flags texts with too few words, or too many words in repeated 8-grams.
    The rest are checked against their language's reference distributions: ``character_distance`` over seven
    character classes, and ``word_distance`` over the top words by document frequency, plus one bin for all others.
    References are built in two passes to exclude outliers: first from the language's distinct documents that
    pass the base rules, then from only those within the thresholds of that initial reference.

    If the text or reference is too small, the distance is null and does not cause rejection. Null text is
    treated as empty and fails the base rules; a null ``lang`` is treated as a separate language. Texts are
    never truncated, and rows with duplicate or null ids are evaluated independently.
    """
    metrics = store(
        _compute_quality_metrics(select_texts(docs, empty_if_null("lang")), rules)
    )
    # n_chars and n_words are the histogram totals, so including them does not affect deduplication.
    profiles = metrics.select(
        "lang", "character_counts", "word_counts", "n_chars", "n_words", "base_failed"
    )
    valid_profiles = store(profiles.filter(~F.col("base_failed")).distinct())
    inliers = _compare_to_references(
        valid_profiles, _build_reference_distributions(valid_profiles, rules), rules
    ).filter("kept")
    return _compare_to_references(
        metrics, _build_reference_distributions(inliers, rules), rules
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop all rows of each ``doc_id`` that has a row rejected by ``evaluate_quality``."""
    rejected_ids = materialize_with_cleanup(
        docs.sparkSession,
        lambda: evaluate_quality(docs, rules).filter("NOT kept").select("doc_id"),
    )
    return exclude_doc_ids(docs, rejected_ids)


def js_distance(counts: Column, reference: Column) -> Column:
    """Compute the Jensen-Shannon distance between two histograms. Neither may be all zeros."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    terms = F.zip_with(
        _normalize_counts(counts),
        _normalize_counts(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.greatest(_array_sum(terms) / 2, F.lit(0.0)))


def _explode_distinct_words(texts: DataFrame) -> DataFrame:
    """Return one (``lang``, ``word``) row per distinct word in each document."""
    return texts.select(
        "lang",
        F.explode_outer(F.array_distinct(split_on_whitespace("text"))).alias("word"),
    ).dropna(subset="word")


def _top_words_per_language(occurrences: DataFrame, size: int) -> DataFrame:
    """Return the ``size`` most frequent rows per language, breaking ties by ascending word with nulls first."""
    counts = occurrences.groupBy(*occurrences.columns).count()
    return top_per_group(
        counts, ["lang"], [F.desc("count"), F.asc_nulls_first("word")], size
    )


def _likely_words(texts: DataFrame) -> DataFrame:
    """Return up to ``_MAX_LIKELY`` (``lang``, ``word``) candidates that are frequent in a sample of the documents."""
    sample_counts = store(
        _explode_distinct_words(texts.sample(_PREVIEW_SHARE, seed=0))
        .groupBy("lang", "word")
        .count()
        .filter("count > 1")
    )
    max_counts = store(sample_counts.groupBy("lang").agg(F.max("count").alias("peak")))
    frequent_words = sample_counts.join(max_counts, "lang").filter(
        F.col("count") >= _LIKELY_SHARE * F.col("peak")
    )
    return (
        frequent_words.orderBy(F.desc("count"))
        .limit(_MAX_LIKELY)
        .select("lang", "word")
    )


def _find_common_words(texts: DataFrame, size: int) -> DataFrame:
    """Find each language's exact top ``size`` words by document frequency, avoiding a full vocabulary shuffle.

    Across all documents, candidate words are counted individually and the rest by hash bucket. A bucket's count
    is an upper bound for each of its words, so candidates that outrank every bucket are the true top words.
    Languages with a bucket in their top ``size`` fall back to a full per-word count.
    """
    word_hash = F.xxhash64("lang", "word")
    candidate_hashes = store(
        _likely_words(texts).select(word_hash.alias("likely")).distinct()
    )
    is_candidate = F.isnotnull("likely")
    word = F.when(is_candidate, F.col("word"))
    bucket = F.when(~is_candidate, F.pmod(word_hash, _BUCKETS))
    occurrences = _explode_distinct_words(texts).join(
        F.broadcast(candidate_hashes), word_hash == F.col("likely"), "left"
    )
    top_counts = _top_words_per_language(
        occurrences.select("lang", word.alias("word"), bucket.alias("bucket")), size
    )
    top_words = store(top_counts.select("lang", "word"))
    fallback_langs = top_words.filter(F.isnull("word")).select("lang")
    if fallback_langs.isEmpty():
        return top_words
    recounted = _top_words_per_language(
        _explode_distinct_words(texts.join(fallback_langs, "lang", "left_semi")), size
    )
    return top_words.join(fallback_langs, "lang", "left_anti").unionByName(
        recounted.select("lang", "word")
    )


def _compute_quality_metrics(texts: DataFrame, rules: QualityRules) -> DataFrame:
    top_words = _find_common_words(texts, rules.common_words)
    words_csv = F.array_join(
        F.transform(F.sort_array(F.collect_list("word")), _escape_list_item), ","
    )
    common_by_lang = store(top_words.groupBy("lang").agg(words_csv.alias("common")))

    # Most characters are plain letters or whitespace, so strip those before counting the other classes.
    marked_chars = F.regexp_replace(
        F.regexp_replace("text", f"[a-z{WHITESPACE_CHAR_CLASS}]+", ""),
        f"[{_PLAIN_LETTERS}]+",
        "",
    )
    nonblank_lines = F.filter(
        F.split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHAR_CLASS}]")
    )
    tokenized = texts.join(common_by_lang, "lang", "left").withColumns(
        {"words": split_on_whitespace("text"), "marked": marked_chars}
    )
    tokenized = tokenized.withColumn("window_hashes", _window_hashes(F.col("words")))
    count_exprs = {
        "n_words": F.size("words"),
        "n_chars": F.length("text"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_marked": F.length("marked"),
        "n_dup_lines": let(
            nonblank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_repeat_words": _count_repeated_words(F.col("words"), F.col("window_hashes")),
        **{
            f"n_{name}": F.regexp_count("marked", F.lit(f"[{chars}]"))
            for name, chars in _MARKED_CLASSES.items()
        },
    }
    word_counts = _word_histogram(
        F.col("words"), F.col("common"), rules.common_words
    ).alias("word_counts")
    count_cols = (expr.cast("long").alias(name) for name, expr in count_exprs.items())
    metrics = tokenized.select("doc_id", "lang", word_counts, *count_cols)

    class_counts = [F.col(f"n_{name}") for name in _MARKED_CLASSES]
    n_spaces = F.col("n_chars") - F.col("word_chars")
    n_letters = F.col("word_chars") - F.col("n_marked")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumns(
        {
            "character_counts": F.array(
                n_spaces,
                n_letters,
                *class_counts,
                F.col("n_marked") - sum(class_counts),
            ),
            "base_failed": (F.col("n_words") < rules.min_words) | is_repetitive,
        }
    )


def _escape_list_item(word: Column) -> Column:
    """Escape a word for a comma-separated list by replacing commas with spaces, which words never contain."""
    return F.replace(word, F.lit(","), F.lit(" "))


def _word_histogram(words: Column, common: Column, size: int) -> Column:
    """Build a histogram: the out-of-vocabulary count, followed by the count of each word in ``common``."""

    def build_histogram(matched_indices: Column) -> Column:
        vocab_indices = F.sequence(F.lit(1), F.lit(size))
        counts = F.transform(
            vocab_indices,
            lambda index: F.size(matched_indices)
            - F.size(F.array_remove(matched_indices, index)),
        )
        return F.array_prepend(counts, F.size(words) - F.size(matched_indices))

    return let(
        F.array_remove(
            F.transform(
                words, lambda word: F.find_in_set(_escape_list_item(word), common)
            ),
            0,
        ),
        build_histogram,
    )


def _window_hashes(values: Column, width: int = 1) -> Column:
    """Hash every sliding window by recursively combining pairs of ``values``, each covering ``width`` words."""
    offset = min(width, _REPEAT_WINDOW - width)
    n_pairs = F.greatest(F.size(values) - offset, F.lit(0))
    left = F.slice(values, 1, n_pairs)
    right = F.slice(values, 1 + offset, n_pairs)
    pair_hashes = F.zip_with(
        left, right, lambda first, second: F.xxhash64(first, second)
    )
    return (
        pair_hashes
        if width + offset == _REPEAT_WINDOW
        else let(pair_hashes, lambda hashes: _window_hashes(hashes, width + offset))
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once in the text.

    The window ``hashes`` act as a cheap prefilter. The remaining candidates are compared by their text.
    """

    def unpack_hash(entry: Column) -> Column:
        return F.shiftright(entry, _PLACE_BITS)

    def decode_window(entry: Column) -> Column:
        start = entry.bitwiseAND(2**_PLACE_BITS - 1).cast("int")
        text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_REPEAT_WINDOW))
        )
        # Put the hash first because the candidates are already sorted by it.
        return F.struct(
            unpack_hash(entry).alias("hash"), text.alias("text"), start.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return _array_sum(increments)

    candidates = _keep_duplicate_entries(
        F.transform(hashes, lambda key, start: F.shiftleft(key, _PLACE_BITS) + start),
        unpack_hash,
    )
    repeats = _keep_duplicate_entries(
        F.transform(candidates, decode_window), lambda window: window["text"]
    )
    has_duplicate_hashes = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_duplicate_hashes, let(F.sort_array(repeats["at"]), count_covered_words)
    ).otherwise(0)


def _keep_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Sort the entries and keep those with the same ``key`` as an adjacent entry."""

    def keep_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), keep_duplicates)


def _build_reference_distributions(
    profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    def sum_histograms(col_name: str, n_bins: int) -> Column:
        return F.expr(
            f"array({', '.join(f'sum({col_name}[{index}])' for index in range(n_bins))})"
        )

    references = profiles.groupBy("lang").agg(
        F.count("*").alias("documents"),
        sum_histograms("character_counts", len(_MARKED_CLASSES) + 3).alias(
            "character_reference"
        ),
        sum_histograms("word_counts", rules.common_words + 1).alias("word_reference"),
    )
    return store(references.filter(F.col("documents") >= rules.min_reference_documents))


def _compare_to_references(
    metrics: DataFrame, references: DataFrame, rules: QualityRules
) -> DataFrame:
    def compute_distance(kind: str, min_words: int) -> Column:
        is_comparable = (F.col("n_words") >= max(min_words, 1)) & F.col(
            "documents"
        ).isNotNull()
        return F.when(
            is_comparable,
            js_distance(F.col(f"{kind}_counts"), F.col(f"{kind}_reference")),
        )

    def exceeds_threshold(kind: str, sample_size_col: str, threshold: float) -> Column:
        # Expected divergence of a sample from its source distribution, using the chi-squared approximation.
        noise = F.try_divide(
            F.size(f"{kind}_counts") - 1, 8 * math.log(2) * F.col(sample_size_col)
        )
        return F.coalesce(
            F.col(f"{kind}_distance") ** 2
            > threshold**2 + rules.noise_allowance * noise,
            F.lit(False),
        )

    scored = metrics.join(references, "lang", "left").withColumns(
        {
            "character_distance": compute_distance("character", rules.min_words),
            "word_distance": compute_distance("word", rules.min_words_to_compare),
        }
    )
    is_character_outlier = exceeds_threshold(
        "character", "n_chars", rules.max_character_distance
    )
    is_word_outlier = exceeds_threshold("word", "n_words", rules.max_word_distance)
    return scored.withColumn(
        "kept", ~(F.col("base_failed") | is_character_outlier | is_word_outlier)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _normalize_counts(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda count: count / total),
    )
