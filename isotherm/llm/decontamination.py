"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken 2003), using only built-in functions.

The k-gram with the minimum hash in each window of words is selected as a fingerprint. Identical windows
select the same k-gram, so a document that shares a window with a benchmark item also shares a fingerprint
with it. Each fingerprint match is expanded to the surrounding candidate windows, which are compared word
for word. No shared window is missed, and hash collisions cannot cause false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.frames import (
    document_key,
    join_lookup,
    materialize_lookup,
    store,
    unique_column_name,
    whole_text,
)

WINDOW_WORDS = 10
NGRAM_WORDS = 6

# Words are runs of ASCII alphanumeric or non-ASCII characters. Separators are listed individually because
# Java regex uses a lookup table for single characters but tests ranges sequentially, which is several times slower.
_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)


def find_matching_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Find every match of ``window_size`` consecutive words of a benchmark item, or of an entire shorter item.

    Each row has the document ``key``, the ``start`` and ``length`` of the match in words, and the ``item_id``.
    Matching ignores ASCII case, punctuation and whitespace.
    """
    if not 1 <= ngram_size <= window_size:
        raise ValueError("gram must be from 1 to window")
    items = benchmark.select(F.col("item_id").alias("key"), _words_column()).filter(
        F.col("key").isNotNull()
    )
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_size)))
    items, *counts = store(
        items, *[F.count_if(F.col("length") == length) for length in range(window_size)]
    )
    items = items.filter("length > 0")
    short_lengths = [length for length in range(1, window_size) if counts[length]]
    short_item_hashes = items.filter(F.col("length") < window_size).select(
        F.xxhash64("words")
    )
    item_fingerprints = (
        _winnow(items, window_size, ngram_size)
        .select("fingerprint")
        .union(short_item_hashes)
        .distinct()
    )

    keyed_docs = docs.select(document_key().alias("key"), whole_text())
    doc_fingerprints = _winnow(
        keyed_docs.select("key", _words_column()), window_size, ngram_size
    )
    if short_lengths:
        doc_fingerprints = doc_fingerprints.union(
            _fingerprint_all_ngrams(
                keyed_docs.select("key", _words_column()), short_lengths
            )
        )
    matches = join_lookup(
        doc_fingerprints, item_fingerprints, ["fingerprint"], "key", "left_semi"
    )
    candidate_windows = (
        matches.selectExpr(
            "key",
            "length",
            "explode(sequence(greatest(position - reach, 0), position)) as start",
        )
        .groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("windows"))
    )

    candidate_passages = (
        keyed_docs.join(materialize_lookup(candidate_windows), "key")
        .select("key", "windows", _words_column())
        .selectExpr("key", "words", "inline_outer(windows)")
        .filter("start + length <= size(words)")
        .select("key", "start", "length", _passage_column())
    )
    item_passages = items.withColumn(
        "start", F.expr("explode(sequence(0, size(words) - length))")
    )
    item_passages = item_passages.select(
        _passage_column(), F.col("key").alias("item_id")
    ).distinct()
    return join_lookup(candidate_passages, item_passages, ["passage"], "key").drop(
        "passage"
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Report ``n_words``, the number of words in matching windows (``n_hit``) and ``item_ids`` per row of ``docs``.

    A null or empty text has no words and is clean. Items with no words or a null ID never match, and
    rows that share an ``item_id`` count as one item. Duplicate documents and those with a null ID are
    reported like any others. Other columns are ignored. An empty benchmark leaves all documents clean.
    """
    positions = F.expr(
        "flatten(transform(windows, own -> sequence(own.start + 1, own.start + own.length)))"
    )
    match_summary = (
        find_matching_windows(docs, benchmark, window_size, ngram_size)
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "length")).alias("windows"),
            F.collect_set("item_id").alias("item_ids"),
        )
        .select(
            "key",
            F.size(F.array_distinct(positions)).alias("n_hit"),
            F.sort_array("item_ids").alias("item_ids"),
        )
    )
    word_counts = docs.select(
        document_key().alias("key"), F.size(_tokenize(whole_text())).alias("n_words")
    )
    return word_counts.join(
        materialize_lookup(match_summary), "key", "left"
    ).selectExpr(
        "key.doc_id",
        "bigint(n_words) as n_words",
        "bigint(coalesce(n_hit, 0)) as n_hit",
        "coalesce(item_ids, array()) as item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    ngram_size: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop the rows that :func:`build_contamination_report` flags as contaminated, keeping all columns."""
    key_col = unique_column_name(docs, "key")
    flagged_keys = (
        find_matching_windows(docs, benchmark, window_size, ngram_size)
        .select(F.col("key").alias(key_col))
        .distinct()
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(materialize_lookup(flagged_keys), key_col, "left_anti")
        .drop(key_col)
    )


def _tokenize(text: Column) -> Column:
    return F.array_remove(F.split(text, _SEPARATOR_PATTERN), "")


def _words_column() -> Column:
    return _tokenize(
        F.translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    ).alias("words")


def _passage_column() -> Column:
    return F.expr("array_join(slice(words, start + 1, length), ' ')").alias("passage")


def _winnow(texts: DataFrame, window_size: int, ngram_size: int) -> DataFrame:
    """Select the leftmost minimum-hash k-gram of each window. The window starts up to ``reach`` words before it."""
    max_offset = window_size - ngram_size
    starts = f"slice(words, 1, greatest(size(words) - {ngram_size - 1}, 0))"
    is_window_min = [
        " and ".join(
            ["true"]
            + [
                f"get(grams, position - {step}) > fingerprint"
                for step in range(1, offset + 1)
            ]
            + [
                f"get(grams, position + {step}) >= fingerprint"
                for step in range(1, max_offset - offset + 1)
            ]
        )
        for offset in range(max_offset + 1)
    ]
    # Use an outer explode: with an inner one, Spark would recompute the array to check whether it is empty.
    return (
        texts.selectExpr(
            "key",
            f"transform({starts}, (word, at) -> xxhash64(slice(words, at + 1, {ngram_size}))) as grams",
        )
        .selectExpr(
            "key", "grams", "posexplode_outer(grams) as (position, fingerprint)"
        )
        .filter(" or ".join(is_window_min))
        .selectExpr(
            "key",
            "position",
            "fingerprint",
            f"{window_size} as length",
            f"{max_offset} as reach",
        )
    )


def _fingerprint_all_ngrams(texts: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Fingerprint every n-gram of the given lengths, to match benchmark items shorter than a window.

    Each such item is a single n-gram, so winnowing could miss it.
    """
    return (
        texts.selectExpr("key", "words", "posexplode_outer(words) as (position, word)")
        .withColumn("length", F.explode(F.lit(list(lengths))))
        .selectExpr(
            "key",
            "position",
            "xxhash64(slice(words, position + 1, length))",
            "length",
            "0",
        )
    )
