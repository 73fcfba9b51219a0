"""Token counts by section or field, computed by tokenizing each whole document once.

Tokens can cross section boundaries, so tokenizing sections separately would count tokens that the model
never sees. Instead, token character spans are joined with section spans. Both are sorted and belong to
the same row, so the interval join is a binary search and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import lengths_to_offsets, iter_chunks, concat_ranges
from isotherm.llm.encoding import EncodedBatch, broadcast_encoder
from isotherm.llm.frames import whole_text

# (name, start, exclusive end), with offsets in code points.
Section = tuple[str | None, int, int]

ATTRIBUTION_RULES = ("first", "last", "majority", "proportional")

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_TOKEN_COUNTS_SCHEMA = "doc_id long, section long, name string, start long, end long, n_tokens double, n_crossing long, doc_tokens long"

_LEAD_END_PATTERN = re.compile(r"[.!?]\s+|\n+|\Z")
_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*")


def lead_and_paragraphs(text: str) -> list[Section]:
    """Split text into a 'lead' (first sentence) and a 'paragraph' per remaining line, with trailing whitespace."""
    lead_end = _LEAD_END_PATTERN.search(text).end()
    return [
        ("lead", 0, lead_end),
        *(
            ("paragraph", *line.span())
            for line in _PARAGRAPH_PATTERN.finditer(text, lead_end)
        ),
    ]


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the fields concatenated as ``text``, and their spans as ``sections``.

    Null fields are treated as empty strings.
    """
    sections, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(whole_text(field))
        sections.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *map(whole_text, fields))
    return df.select("doc_id", text.alias("text"), F.array(*sections).alias("sections"))


def attribute_tokens(
    docs: DataFrame,
    tokenizer: str,
    sections: Column | Callable[[str], Iterable[Section]] = lead_and_paragraphs,
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per document section. Each document's ``n_tokens`` values sum to its ``doc_tokens``.

    ``sections`` is a column of (name, start, end) structs, or a function that extracts them from a text. A
    token that crosses a boundary is counted in ``n_crossing`` of every section it overlaps. ``rule`` assigns
    it to the section containing its 'first' or 'last' character, to the section with the 'majority' of its
    characters (the earlier one on a tie), or to all of them in 'proportional' shares.

    Gaps between sections become sections with a null name. Overlapping text is assigned to the section that
    starts first. Sections are clipped to the text, and those with a null start or end are ignored. A null or
    empty text yields a row with zero tokens. Rows are processed independently, regardless of ``doc_id``.
    Other columns are ignored, and empty input produces empty output.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer, with_spans=True)
    section_fn = None if isinstance(sections, Column) else sections
    section_cols = (
        []
        if section_fn
        else [F.array_compact(sections.cast(_SECTIONS_SCHEMA)).alias("sections")]
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            if section_fn:
                raw_sections = map(section_fn, chunk["text"].to_pylist())
            else:
                raw_sections = (
                    [tuple(section.values()) for section in row or []]
                    for row in chunk["sections"].to_pylist()
                )
            yield _count_section_tokens(
                chunk, raw_sections, encoder().encode(chunk["text"]), rule
            )

    return docs.select(
        F.col("doc_id").cast("long"), whole_text(), *section_cols
    ).mapInArrow(count_partition, _TOKEN_COUNTS_SCHEMA)


def allocate_tokens(
    spans: np.ndarray, offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allocated and boundary-crossing token counts for each section delimited by ``offsets``."""
    n_sections = len(offsets) - 1
    first_section = np.repeat(
        np.arange(n_sections), np.diff(np.searchsorted(spans[:, 0], offsets))
    )
    is_crossing = spans[:, 1] > offsets[1:][first_section]
    n_contained = np.bincount(first_section[~is_crossing], minlength=n_sections)

    spans = spans[is_crossing]
    first_section = first_section[is_crossing]
    last_section = np.searchsorted(offsets, spans[:, 1]) - 1
    n_spanned = last_section - first_section + 1
    token = np.repeat(np.arange(len(spans)), n_spanned)
    section = concat_ranges(first_section, n_spanned)
    overlap = np.minimum(spans[token, 1], offsets[section + 1]) - np.maximum(
        spans[token, 0], offsets[section]
    )
    if rule == "proportional":
        n_allocated = np.bincount(
            section, overlap / (spans[token, 1] - spans[token, 0]), n_sections
        )
    else:
        majority_section = section[
            np.lexsort([-overlap, token])[lengths_to_offsets(n_spanned)[:-1]]
        ]
        n_allocated = np.bincount(
            {
                "first": first_section,
                "last": last_section,
                "majority": majority_section,
            }[rule],
            minlength=n_sections,
        )
    return n_contained + n_allocated.astype(float), np.bincount(
        section[overlap > 0], minlength=n_sections
    )


def _count_section_tokens(
    chunk: pa.RecordBatch,
    raw_sections: Iterable[Iterable[Section]],
    encoded: EncodedBatch,
    rule: str,
) -> pa.RecordBatch:
    normalized = [
        _normalize_sections(sections, length)
        for sections, length in zip(
            raw_sections, pc.utf8_length(chunk["text"]).to_pylist()
        )
    ]
    section_counts = np.array([len(sections) for sections in normalized])
    names, starts, ends = zip(
        *(section for sections in normalized for section in sections)
    )
    starts = np.array(starts)
    ends = np.array(ends)
    doc_indices = np.repeat(np.arange(len(chunk)), section_counts)
    n_tokens, n_crossing = allocate_tokens(
        encoded.spans, lengths_to_offsets(ends - starts), rule
    )
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "section": concat_ranges(np.zeros_like(section_counts), section_counts),
            "name": pa.array(names, pa.string()),
            "start": starts,
            "end": ends,
            "n_tokens": n_tokens,
            "n_crossing": n_crossing,
            "doc_tokens": np.diff(encoded.bounds)[doc_indices],
        }
    )


def _normalize_sections(sections: Iterable[Section], text_length: int) -> list[Section]:
    """Sort and clip sections and fill the gaps, so that each character belongs to exactly one section."""
    normalized, cursor = [], 0
    for name, start, end in sorted(
        (s for s in sections if None not in s[1:]), key=lambda s: s[1:]
    ):
        start = min(max(start, cursor), text_length)
        if start > cursor:
            normalized.append((None, cursor, start))
        cursor = min(max(end, start), text_length)
        normalized.append((name, start, cursor))
    return (
        normalized
        if normalized and cursor == text_length
        else [*normalized, (None, cursor, text_length)]
    )
