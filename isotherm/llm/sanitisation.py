"""Information-theoretic sanitisation of personal data (Sánchez and Batet 2016).

The protected entities are the identifiers in a document. Masking one is not enough if it can be inferred
from context. An entity c has information content IC(c) = -log p(c), of which a term t discloses
PMI(c, t) = log p(c, t) / (p(c) p(t)), where each p is a fraction of all documents. A term that reaches the
disclosure threshold is generalised to a prefix, or redacted if the prefix also reaches the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    PUNCTUATION,
    WordBatch,
    normalize_words,
    lengths_to_offsets,
    iter_chunks,
    split_words,
)
from isotherm.llm.frames import (
    join_lookup,
    limit_arrow_batch_size,
    text_digest,
    whole_text,
)
from isotherm.llm.identifiers import (
    PII_PREFILTER_REGEX,
    Span,
    canonicalize_identifier,
    find_identifiers,
)
from isotherm.sources.outputs import materialize

TERM_KIND = "term"

_WORD_PATTERN = re.compile(r"[^ \t-\r]+")
_NAME_PART_PATTERN = re.compile("[a-z]+")

_TERM_LISTS_SCHEMA = "digest binary, terms array<string>"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_SANITISED_SCHEMA = "struct<text: string, spans: array<struct<kind: string, start: long, end: long, replacement: string>>>"


@dataclass(frozen=True)
class DisclosureConfig:
    """Thresholds for deciding whether a term reveals an entity.

    The term must disclose at least ``share`` of the entity's information content. A rare word can do so
    through one chance co-occurrence, so a second signal is required: the two co-occur in ``min_texts``
    distinct texts, the term is part of an identifier, or it looks like a name or number and is within
    ``near_words`` words of an identifier. Generalisation keeps the first ``general_letters`` characters.
    """

    share: float = 0.9
    min_texts: int = 3
    general_letters: int = 3
    near_words: int = 5


def find_revealing_terms(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Return, per text ``digest``, the ``terms`` and generalisations that reveal an entity in that text.

    ``suspects`` holds those that reach the threshold but co-occur in too few texts to rule out chance.

    Entities that occur in exactly the same texts have identical statistics and are grouped into one
    cohort, so a long list of addresses costs no more than a single address.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_digest(), whole_text())
    cohorts = materialize(_build_entity_cohorts(texts))
    doc_frequencies = (
        texts.select("text")
        .mapInArrow(
            lambda batches: _count_document_frequencies(batches, config),
            "term string, n long",
        )
        .groupBy("term")
        .agg(F.sum("n").alias("term_docs"))
    )
    pii_texts = join_lookup(
        texts, cohorts.select("digest").distinct(), ["digest"], "text", "left_semi"
    )
    term_lists = pii_texts.distinct().mapInArrow(
        lambda batches: _build_term_lists(batches, config), _TERM_LISTS_SCHEMA
    )
    cooccurrences = cohorts.join(materialize(term_lists), "digest").withColumn(
        "term", F.explode("terms")
    )
    cooccurrence_counts = materialize(
        cooccurrences.groupBy("cohort", "entity_docs", "term").agg(
            F.sum("copies").alias("both_docs"),
            (F.count("*") >= config.min_texts).alias("recurs"),
        )
    )

    n_docs = float(docs.count())
    information_content = F.log(n_docs / F.col("entity_docs"))
    pmi = information_content + F.log(F.col("both_docs") / F.col("term_docs"))
    revealing_terms = (
        join_lookup(cooccurrence_counts, doc_frequencies, ["term"], "cohort")
        .filter((pmi > 0) & (pmi >= config.share * information_content))
        .select("cohort", "term", "recurs")
    )
    matches = join_lookup(
        cooccurrences.select("digest", "cohort", "term"),
        revealing_terms,
        ["cohort", "term"],
        "digest",
    )
    return matches.groupBy("digest").agg(
        F.collect_set(F.when(F.col("recurs"), F.col("term"))).alias("terms"),
        F.collect_set(F.when(~F.col("recurs"), F.col("term"))).alias("suspects"),
    )


def sanitise(
    docs: DataFrame, config: DisclosureConfig = DisclosureConfig()
) -> DataFrame:
    """Sanitise ``text`` and add a ``spans`` column listing the replaced ranges of the original.

    Each span has a ``kind`` (an identifier kind or 'term'), ``start`` and ``end`` offsets in code
    points, and a ``replacement``. Spans are sorted by start, then kind. Overlapping spans are replaced
    together by the first one's replacement. Documents without identifiers are unchanged.

    Null text stays null and has no spans. Every row, including duplicates, counts as a document and is returned.
    Any existing ``spans`` column is overwritten and other columns are preserved. Empty input produces empty output.
    """

    @F.arrow_udf(_SANITISED_SCHEMA)
    def sanitise_batch(
        texts: pa.Array, terms: pa.Array, suspects: pa.Array
    ) -> pa.Array:
        sanitised_texts = [None] * len(texts)
        spans = [[]] * len(texts)
        for row, text, identifiers in _iter_identifiers(texts):
            replacements = [(*span, f"<{span.kind.upper()}>") for span in identifiers]
            recurring_terms, suspect_terms = (
                set(column[row].as_py() or ()) for column in (terms, suspects)
            )
            replacements += _find_term_spans(
                text, identifiers, recurring_terms, suspect_terms, config
            )
            spans[row] = sorted(replacements, key=lambda span: span[1])
            sanitised_texts[row] = _replace(text, spans[row])
        columns = [
            pa.array(sanitised_texts, pa.string()),
            pa.array(spans, pa.list_(_SPAN_TYPE)),
        ]
        return pa.StructArray.from_arrays(columns, ["text", "spans"])

    docs = docs.drop("spans")
    rows = docs.select(F.struct("*").alias("row"), text_digest())
    with_terms = join_lookup(
        rows, find_revealing_terms(docs, config), ["digest"], F.to_json("row"), "left"
    )
    result = with_terms.select(
        "row",
        sanitise_batch(whole_text("row.text"), "terms", "suspects").alias("result"),
    )
    row = F.col("row").withField(
        "text", F.coalesce("result.text", F.col("row.text").cast("string"))
    )
    return result.select(row.alias("row"), "result.spans").select("row.*", "spans")


def _build_entity_cohorts(texts: DataFrame) -> DataFrame:
    """Return a row per text ``digest`` and ``cohort``, with the text's ``copies`` and the cohort's ``entity_docs``."""
    mentions = materialize(
        texts.mapInArrow(_extract_entity_mentions, "digest binary, entity string")
        .groupBy(F.xxhash64("entity").alias("entity"), "digest")
        .agg(F.count("*").alias("copies"))
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("entity_docs"),
        F.bit_xor(F.xxhash64("digest")).alias("cohort"),
    )
    cohort_mentions = join_lookup(mentions, entities, ["entity"], "digest")
    return cohort_mentions.select(
        "digest", "copies", "cohort", "entity_docs"
    ).distinct()


def _iter_identifiers(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and identifier spans of each text that contains an identifier."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_REGEX)
    ).to_pylist():
        text = texts[row].as_py()
        if identifiers := find_identifiers(text):
            yield row, text, identifiers


def _extract_entity_mentions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        mentions = {
            (row, canonicalize_identifier(text, span))
            for row, text, spans in _iter_identifiers(chunk["text"])
            for span in spans
        }
        if mentions:
            rows, entities = zip(*mentions)
            yield pa.record_batch(
                {"digest": chunk["digest"].take(list(rows)), "entity": list(entities)}
            )


def _spellings(words: pa.Array, config: DisclosureConfig) -> tuple[pa.Array, pa.Array]:
    """Return each word's normalized term and its generalisation, which is empty if the term is too short."""
    terms = normalize_words(words)
    prefixes = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(terms, 0, config.general_letters), "*", ""
    )
    return terms, pc.if_else(
        pc.greater(pc.utf8_length(terms), config.general_letters), prefixes, ""
    )


def _extract_distinct_terms(
    texts: pa.Array, config: DisclosureConfig
) -> list[WordBatch]:
    words = split_words(texts)
    return [
        words.respelled(vocabulary).distinct()
        for vocabulary in _spellings(words.vocabulary, config)
    ]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], config: DisclosureConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for terms in _extract_distinct_terms(chunk["text"], config):
            counts = np.bincount(terms.codes, minlength=len(terms.vocabulary))
            yield pa.record_batch({"term": terms.vocabulary, "n": counts}).filter(
                counts > 0
            )


def _build_term_lists(
    batches: Iterator[pa.RecordBatch], config: DisclosureConfig
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        for terms in _extract_distinct_terms(chunk["text"], config):
            term_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(terms.counts), terms.vocabulary.take(terms.codes)
            )
            yield pa.record_batch({"digest": chunk["digest"], "terms": term_lists})


def _find_term_spans(
    text: str,
    identifiers: list[Span],
    recurring_terms: set[str],
    suspect_terms: set[str],
    config: DisclosureConfig,
) -> Iterator[tuple]:
    """Yield spans of revealing terms outside identifiers, using the generalisation as the replacement if safe."""
    unsafe_terms = recurring_terms | suspect_terms
    if not unsafe_terms:
        return
    identifier_mask = np.zeros(len(text), bool)
    identifier_parts = set()
    for _, start, end in identifiers:
        identifier_mask[start:end] = True
        identifier_parts.update(_NAME_PART_PATTERN.findall(text[start:end].lower()))
    words = list(_WORD_PATTERN.finditer(text))
    terms, prefixes = _spellings(pa.array([word[0] for word in words]), config)
    revealing_terms = recurring_terms | (suspect_terms & identifier_parts)
    candidates = []
    for i, (word, term, prefix) in enumerate(
        zip(words, terms.to_pylist(), prefixes.to_pylist())
    ):
        if term in unsafe_terms:
            start = word.end() - len(word[0].lstrip(PUNCTUATION))
            end = word.start() + len(word[0].rstrip(PUNCTUATION))
            if not identifier_mask[start:end].any():
                candidates.append((term, start, end, prefix))
                context = words[
                    max(i - config.near_words, 0) : i + config.near_words + 1
                ]
                if (
                    _looks_like_name(word[0])
                    and identifier_mask[context[0].start() : context[-1].end()].any()
                ):
                    revealing_terms.add(term)
    for term, start, end, prefix in candidates:
        if term in revealing_terms:
            yield TERM_KIND, start, end, (
                prefix
                if prefix and prefix not in unsafe_terms
                else f"<{TERM_KIND.upper()}>"
            )


def _looks_like_name(word: str) -> bool:
    """Return whether a word could be a name. Numbers and words in caseless scripts also qualify."""
    return not word.islower() and any(map(str.isalnum, word))


def _replace(text: str, spans: Iterable[tuple]) -> str:
    parts, cursor = [], 0
    for _, start, end, replacement in spans:
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
