"""Main-text extraction by wrapper induction.

Each host gets a skeleton: the DOM structure of the shortest page with its most common layout. All of the
host's pages are aligned to it by simple tree matching, which assigns each text block a slot (a tree path).
Text that appears in the same slot on most pages is template text. The subtree where the varying text is
concentrated is the content slot. A longer page may have nodes next to that slot which the skeleton lacks.
These are classified per page, so an article keeps its extra sections even if few other pages have any.

Rotating ads and reader comments also vary, so nodes that the markup identifies as such never count as
content. Pages are aligned map-side and only counts are shuffled, so this scales to hosts of any size.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.arrays import iter_chunks
from isotherm.llm.dom import HEADING_TAGS, TreeMatcher, Node, Shape, parse_html, get_tag
from isotherm.llm.frames import join_lookup, store, whole_text
from isotherm.operators.skew import join_dimension

# Text is template text if it appears in the same slot on more than this fraction of the host's pages.
TEMPLATE_MIN_PAGE_FRACTION = 0.5

# Minimum page count for prose to be template text, since two or three versions of an article also share paragraphs.
_PROSE_WEIGHT = 4

_PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_LANDMARK_TAGS = frozenset({"article", "main"})
_CONTAINER_TAGS = _LANDMARK_TAGS | {
    "div",
    "section",
    "form",
    "center",
    "table",
    "tbody",
    "tr",
    "td",
}

# These labels are too common to imply that two siblings hold the same kind of content.
_GENERIC_TAGS = frozenset({"div", "td", "tr"})

# The content slot narrows to a child that has at least this fraction of the varying text.
_DOMINANT_FRACTION = 0.6

_HOST_PATTERN = r"^\s*(?:[\w+.-]+:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_ALIGNED_TEXT_SCHEMA = (
    "host string, slot array<int>, text_hash long, weight long, page_hash long"
)


def induce_wrappers(
    pages: DataFrame, min_page_fraction: float = TEMPLATE_MIN_PAGE_FRACTION
) -> DataFrame:
    """Return one row per ``host`` with its ``skeleton``, ``content_slot`` path and ``template`` text hashes.

    All pages are counted. Template text must recur on distinct pages, so duplicate pages alone don't produce any.
    """
    pages = pages.select(_host_column(), whole_text("html")).filter(
        "host != '' and html != ''"
    )
    tags = F.array_distinct(
        F.regexp_extract_all("html", F.lit("<([a-zA-Z][a-zA-Z0-9]*)"))
    )
    skeletons, n_hosts = store(
        pages.groupBy("host", F.xxhash64(tags).alias("layout"))
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(F.octet_length("html"), "html")).alias("example"),
        )
        .groupBy("host")
        .agg(
            F.sum("n").alias("n_pages"),
            F.max_by("example.html", F.struct("n", "layout")).alias("html"),
        )
        .mapInArrow(
            _parse_skeleton_batches, "host string, n_pages long, skeleton string"
        )
    )
    text_stats = (
        join_dimension(pages, skeletons.drop("n_pages"), ["host"], "html")
        .mapInArrow(_align_text_batches, _ALIGNED_TEXT_SCHEMA)
        .groupBy("host", "slot", "text_hash")
        .agg(
            F.count("*").alias("pages"),
            F.sum("weight").alias("weight"),
            (F.min("page_hash") != F.max("page_hash")).alias("on_different_pages"),
        )
    )
    is_template = F.col("on_different_pages") & (
        F.col("pages") > min_page_fraction * F.col("n_pages")
    )
    slots = (
        join_dimension(
            text_stats, skeletons.drop("skeleton"), ["host"], "text_hash", rows=n_hosts
        )
        .groupBy("host", "slot")
        .agg(
            F.sum(F.when(is_template, 0).otherwise(F.col("weight"))).alias("varying"),
            F.collect_list(F.when(is_template, F.struct("text_hash", "pages"))).alias(
                "template"
            ),
        )
        .groupBy("host")
        .agg(
            F.collect_list(F.struct("slot", "varying")).alias("slots"),
            F.flatten(F.collect_list("template")).alias("template"),
        )
    )
    base_schema = "host string, skeleton string, template array<struct<text_hash: long, pages: long>>"
    return slots.join(skeletons, "host").mapInArrow(
        _build_wrapper_batches, f"{base_schema}, content_slot array<int>"
    )


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text``: the non-template blocks in its content slot.

    HTML entities are decoded, whitespace within a block is collapsed, and blocks are joined by a blank
    line. ``wrappers`` are induced from ``pages`` unless provided. A page with an unknown host, or whose
    layout lacks the slot, is used as its own skeleton. Null or empty HTML yields empty text. Duplicate rows
    and null IDs are processed normally, other columns are ignored, and empty input returns no rows.
    """
    wrappers = induce_wrappers(pages) if wrappers is None else wrappers
    keyed_pages = pages.select(
        F.struct("page_id", "url").alias("page"), _host_column(), whole_text("html")
    )
    wrapper_lookup = wrappers.select(
        "host",
        F.to_json(F.struct("skeleton", "content_slot", "template")).alias("wrapper"),
    )

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "html"):
            matcher, serialized = TreeMatcher(), chunk["wrapper"].to_pylist()
            parsed = {raw: _Wrapper(raw) for raw in set(serialized) if raw}
            texts = [
                _extract_page_text(parse_html(page), parsed.get(raw), matcher)
                for page, raw in zip(_get_html_pages(chunk), serialized)
            ]
            yield pa.record_batch(
                {"page": chunk["page"], "text": pa.array(texts, pa.string())}
            )

    joined = join_lookup(keyed_pages, wrapper_lookup, ["host"], "page", "left")
    return joined.mapInArrow(
        extract_batches, keyed_pages.select("page", F.col("html").alias("text")).schema
    ).select("page.*", "text")


def find_content_slot(skeleton: Shape, slot_weights: Mapping[tuple, int]) -> tuple:
    """Return the content slot's path, descending from the root while a single container holds the whole article."""
    subtree_weights = Counter()
    for slot, weight in slot_weights.items():
        subtree_weights.update({slot[:depth]: weight for depth in range(len(slot) + 1)})

    def has_content_in(shape: Shape, slot: tuple, tags: Iterable[str]) -> bool:
        child_matches = (
            has_content_in(child, (*slot, index), tags)
            for index, child in enumerate(shape[1])
        )
        return subtree_weights[slot] > 0 and (
            get_tag(shape[0]) in tags or any(child_matches)
        )

    shape, slot = skeleton, ()
    while get_tag(shape[0]) != "article":
        children = {
            (*slot, index): child
            for index, child in enumerate(shape[1])
            if subtree_weights[(*slot, index)]
        }
        landmark_paths = [
            path
            for path, child in children.items()
            if has_content_in(child, path, _LANDMARK_TAGS)
        ]
        best_path = max(
            landmark_paths or children, key=subtree_weights.get, default=None
        )
        if best_path is None or get_tag(children[best_path][0]) not in _CONTAINER_TAGS:
            break
        best_child = children.pop(best_path)
        has_title_sibling = any(
            has_content_in(child, path, {"h1"}) for path, child in children.items()
        )
        has_continuation = best_child[0] not in _GENERIC_TAGS and any(
            child[0] == best_child[0] for child in children.values()
        )
        is_dominant = (
            subtree_weights[best_path] >= _DOMINANT_FRACTION * subtree_weights[slot]
        )
        has_prose_sibling = any(
            get_tag(child[0]) in _PROSE_TAGS for child in children.values()
        )
        if has_continuation or (
            has_title_sibling and not has_content_in(best_child, best_path, {"h1"})
        ):
            break
        if not landmark_paths and (has_prose_sibling or not is_dominant):
            break
        shape, slot = best_child, best_path
    return slot


class _Wrapper:
    """A host's extraction rules, deserialized from JSON."""

    def __init__(self, serialized: str):
        fields = json.loads(serialized)
        self.skeleton = _deserialize_shape(fields["skeleton"])
        self.slot = tuple(fields["content_slot"])
        self._template = {
            entry["text_hash"]: entry["pages"] for entry in fields["template"]
        }

    def is_template(self, block: Node, tag: str, slot: tuple) -> bool:
        return self._template.get(_text_hash(block, slot), 0) >= (
            _PROSE_WEIGHT if tag in _PROSE_TAGS else 1
        )

    def article(
        self, node: Node, shape: Shape, matcher: TreeMatcher, slot: tuple = ()
    ) -> list[tuple[Node, str, tuple]]:
        """Return the blocks of the content slot under ``node`` and its continuations, or [] if the slot is missing."""
        if slot == self.slot:
            return _get_content_blocks(matcher.place(node, shape, slot), slot)
        section_index = self.slot[len(slot)]
        alignment = matcher.match(node.shape, shape)[1]
        section = shape[1][section_index]
        section_slot = (*slot, section_index)
        matched, unmatched = {}, {}
        for index, run in enumerate(node.runs()):
            if index not in alignment:
                unmatched |= {
                    child: self._unmatched(node, child, section, section_slot, matcher)
                    for child in run
                }
            elif alignment[index] == section_index:
                matched |= {
                    child: self.article(child, section, matcher, section_slot)
                    for child in run
                }
        if not any(matched.values()):
            return []
        if any(unmatched.values()):
            has_landmark = _path_has_landmark(section, self.slot[len(section_slot) :])
            in_landmark = _path_has_landmark(self.skeleton, slot)
            matched |= {
                child: unmatched[child]
                for child in _find_continuation_nodes(
                    node, matched, unmatched, section[0], has_landmark, in_landmark
                )
            }
        return [entry for child in node.children for entry in matched.get(child, ())]

    def _unmatched(
        self,
        parent: Node,
        sibling: Node,
        section: Shape,
        slot: tuple,
        matcher: TreeMatcher,
    ) -> list[tuple[Node, str, tuple]]:
        """Return the blocks of a sibling of the ``section`` at ``slot``, excluding template text of either position."""
        aligned = list(
            matcher.place(Node(parent.label, children=[sibling]), None, slot[:-1])
        )
        aligned_to_section = matcher.place(sibling, (sibling.label, section[1]), slot)
        template_blocks = {
            entry[0]
            for entry in (*aligned, *aligned_to_section)
            if self.is_template(*entry)
        }
        return [
            entry
            for entry in aligned
            if not entry[0].furniture and entry[0] not in template_blocks
        ]


def _find_continuation_nodes(
    parent: Node,
    matched: Mapping[Node, list],
    unmatched: Mapping[Node, list],
    label: str,
    has_landmark: bool,
    in_landmark: bool,
) -> Iterator[Node]:
    """Yield the ``unmatched`` children that belong to the same article as the ``matched`` children.

    Sections that share the matched children's non-generic ``label`` are included, as is the title if they
    lack one. If a landmark delimits the article (``has_landmark``), nothing else is. Otherwise the article
    continues from its title, excluding link lists and, unless ``in_landmark``, small divs of bare text.
    """
    tags = {
        child: {tag for block, tag, _ in entries if _content_weight(block, tag)}
        for child, entries in unmatched.items()
    }
    text_divs = {
        child
        for child in unmatched
        if tags[child] == {"div"} and child.label != label and not child.text
    }
    weights = {
        child: sum(_content_weight(*entry[:2]) for entry in entries)
        for child, entries in {**matched, **unmatched}.items()
    }
    divs_are_small = sum(map(weights.get, text_divs)) <= (1 - _DOMINANT_FRACTION) * sum(
        weights.values()
    )
    has_title = any(
        tag == "h1" for entries in matched.values() for _, tag, _ in entries
    )
    article_started = not has_title
    for child in parent.children:
        if child not in unmatched:
            is_continuation = False
        elif (child.label == label and label not in _GENERIC_TAGS) or (
            "h1" in tags[child] and not has_title
        ):
            is_continuation = True
        elif has_landmark or not tags[child]:
            is_continuation = False
        elif article_started:
            is_continuation = in_landmark or not (child in text_divs and divs_are_small)
        else:
            is_continuation = "h1" in tags[child] or get_tag(child.label) in _PROSE_TAGS
        article_started = article_started or is_continuation or child in matched
        if is_continuation:
            yield child


def _path_has_landmark(shape: Shape, path: tuple) -> bool:
    return get_tag(shape[0]) in _LANDMARK_TAGS or (
        bool(path) and _path_has_landmark(shape[1][path[0]], path[1:])
    )


def _extract_page_text(
    page: Node, wrapper: _Wrapper | None, matcher: TreeMatcher
) -> str:
    article_blocks = wrapper.article(page, wrapper.skeleton, matcher) if wrapper else []
    if article_blocks:
        return "\n\n".join(
            block.text
            for block, tag, slot in article_blocks
            if not wrapper.is_template(block, tag, slot)
        )
    aligned = list(matcher.place(page, page.shape))
    slot_weights = Counter()
    for block, tag, slot in aligned:
        slot_weights[slot] += _content_weight(block, tag)
    return "\n\n".join(
        block.text
        for block, _, _ in _get_content_blocks(
            aligned, find_content_slot(page.shape, slot_weights)
        )
    )


def _get_content_blocks(
    aligned: Iterable[tuple[Node, str, tuple]], content_slot: tuple
) -> list[tuple[Node, str, tuple]]:
    """Return the blocks in a content slot. If the slot is the whole page, drop link-only blocks as navigation."""
    return [
        (block, tag, slot)
        for block, tag, slot in aligned
        if slot[: len(content_slot)] == content_slot
        and not block.furniture
        and (content_slot or _content_weight(block, tag))
    ]


def _content_weight(block: Node, tag: str) -> int:
    """Score a block by its text length, ignoring link text except in headings. Boilerplate scores 0."""
    return (
        0
        if block.furniture
        else len(block.text) - (0 if tag in HEADING_TAGS else block.link_chars)
    )


def _parse_skeleton_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        shapes = [json.dumps(parse_html(page).shape) for page in _get_html_pages(chunk)]
        yield chunk.select(["host", "n_pages"]).append_column(
            "skeleton", pa.array(shapes)
        )


def _align_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        matcher, serialized, rows = TreeMatcher(), chunk["skeleton"].to_pylist(), []
        skeletons = {
            skeleton_json: _deserialize_shape(skeleton_json)
            for skeleton_json in set(serialized)
        }
        for host, page, skeleton_json in zip(
            chunk["host"].to_pylist(), _get_html_pages(chunk), serialized
        ):
            aligned = [
                entry
                for entry in matcher.place(parse_html(page), skeletons[skeleton_json])
                if not entry[0].furniture
            ]
            stats_by_hash = {
                _text_hash(block, slot): (slot, _content_weight(block, tag))
                for block, tag, slot in aligned
            }
            page_hash = _hash_string("\n".join(block.text for block, _, _ in aligned))
            rows += [
                (host, slot, text_hash, weight, page_hash)
                for text_hash, (slot, weight) in stats_by_hash.items()
            ]
        if rows:
            hosts, slots, *numeric_columns = zip(*rows)
            columns = [
                pa.array(hosts),
                pa.array(slots, pa.list_(pa.int32())),
                *map(pa.array, numeric_columns),
            ]
            yield pa.record_batch(
                columns, ["host", "slot", "text_hash", "weight", "page_hash"]
            )


def _build_wrapper_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content_slots = [
            find_content_slot(
                _deserialize_shape(skeleton_json),
                {tuple(entry["slot"]): entry["varying"] for entry in slots},
            )
            for skeleton_json, slots in zip(
                batch["skeleton"].to_pylist(), batch["slots"].to_pylist()
            )
        ]
        projected = batch.select(["host", "skeleton", "template"])
        yield projected.append_column(
            "content_slot", pa.array(content_slots, pa.list_(pa.int32()))
        )


def _host_column() -> Column:
    return F.lower(F.regexp_extract(whole_text("url"), _HOST_PATTERN, 1)).alias("host")


def _get_html_pages(chunk: pa.RecordBatch) -> list[str]:
    return chunk["html"].to_pylist()


def _deserialize_shape(serialized: str) -> Shape:
    def to_tuple(shape: list) -> Shape:
        return shape[0], tuple(map(to_tuple, shape[1]))

    return to_tuple(json.loads(serialized))


def _text_hash(block: Node, slot: tuple) -> int:
    return _hash_string(f"{slot}{block.text}")


def _hash_string(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
