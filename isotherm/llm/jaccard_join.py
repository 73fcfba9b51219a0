"""Exact Jaccard similarity self-join on word shingles, using count-vector R-trees.

An R-tree over the whole corpus would not fit in one task, so the index is partitioned:

1. Identical texts are deduplicated, and texts with no shared prefix shingle are pruned (``shingles``).
2. Each remaining text is assigned to one cell, keyed by its most frequent prefix shingle. Oversized
   cells are split into slices to bound their size.
3. Two cells that share a prefix shingle form a tile. Each tile indexes one cell in an R-tree, probes
   it with the other (``count_tree``), and verifies the candidate pairs against their shingle sets.

Connected components need only a spanning set of edges. A first pass compares texts that share an anchor
shingle, in overlapping slices, and the full search then runs only across different components. The cost
of a large near-duplicate cluster is thus roughly linear, not quadratic, and no cross-component edge is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.components import connected_components
from isotherm.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from isotherm.llm.frames import (
    select_id_and_text,
    join_lookup,
    limit_arrow_batch_size,
    materialize_lookup,
    split_unique_and_duplicates,
    store,
    text_digest,
    unique_column_name,
)
from isotherm.llm.shingles import BATCH_BYTES, compute_shingle_sets, build_text_profiles
from isotherm.operators.skew import join_dimension

# The count-vector dimension is the tile's mean set size clipped to this range, which keeps the pruning bound tight.
_GROUP_COUNT_RANGE = (16, 4096)

# Fixed per-text overhead, in shingles, which caps the number of short texts in a cell.
_TEXT_SHINGLES = 32

# Once this many texts in one component share a shingle, it is worth skipping comparisons among them.
_SETTLED_TEXTS = 16

_EDGE_COLUMNS = ["left_id", "right_id", "n_shared", "n_union"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    ``cell_shingles`` and ``batch_bytes`` bound task memory and do not affect the result.
    """

    width: int = 5
    percent: int = 75
    cell_shingles: int = 1 << 16
    batch_bytes: int = BATCH_BYTES

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be at least 1, and percent from 1 to 100")


class JaccardJoin:
    """Similarity self-join over documents. The constructor scans the corpus and materializes the search inputs.

    Texts that are null or have no words have empty shingle sets and never match. Nor do rows with a
    null id. Rows with the same id count as one document, with the matches of all its texts. The
    threshold is inclusive. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(self, docs: DataFrame, config: SimilarityConfig = SimilarityConfig()):
        limit_arrow_batch_size(docs.sparkSession)
        docs = select_id_and_text(docs)
        self._similarity = config
        profiles, n_texts = store(
            build_text_profiles(docs, config.width, config.percent, config.batch_bytes)
        )
        self._searchable = profiles.filter("class_id is not null and size(anchors) > 0")
        sizes = profiles.select("digest", "n_shingles", "class_id")
        rows = join_dimension(
            docs.select("doc_id", text_digest()),
            sizes,
            ["digest"],
            "doc_id",
            rows=n_texts,
        )
        class_id_expr = (
            "if(n_shingles > 0 and doc_id is not null, class_id, doc_id) as class_id"
        )
        self._classes, self._n_rows = store(
            rows.selectExpr("doc_id", "n_shingles", class_id_expr)
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``class_id`` (minimum id with that text, if it has words)."""
        return self._classes

    def pairs(self) -> DataFrame:
        """Return all matching class pairs, as ``left_id`` < ``right_id`` with ``n_shared`` and ``n_union``."""
        return self._search(
            self._tiles(self._searchable.withColumnRenamed("class_id", "label")),
            spanning=False,
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (minimum id in its connected component)."""
        edges = self._search(self._anchor_tiles(), spanning=True).select(
            "left_id", "right_id"
        )
        components = connected_components(
            edges.union(self._classes.select("class_id", "doc_id"))
        )
        tiles = self._tiles(
            self._with_component(self._searchable, "class_id", components, "label")
        )
        components = connected_components(
            self._search(tiles, spanning=True)
            .select("left_id", "right_id")
            .union(components)
        )
        return self._with_component(
            self._classes, "doc_id", components, "component_id"
        ).drop("class_id")

    def _with_component(
        self, df: DataFrame, node_col: str, components: DataFrame, output_col: str
    ) -> DataFrame:
        components = components.withColumnRenamed("node", node_col)
        joined = join_dimension(
            df,
            components,
            [node_col],
            node_col,
            "left",
            rows=self._n_rows,
            bounded=True,
        )
        return joined.withColumn(output_col, F.coalesce("component", node_col)).drop(
            "component"
        )

    def _anchor_tiles(self) -> DataFrame:
        """Build a tile per slice of the texts sharing an anchor. Slice n also goes to tile n // 2, so all can connect."""
        estimated_size = F.col("holders") * (F.col("n_shingles") + _TEXT_SHINGLES)
        return (
            self._searchable.select("*", F.inline("anchors"))
            .withColumn(
                "slice",
                F.pmod(
                    F.xxhash64("digest", "shingle"),
                    F.ceil(estimated_size / self._similarity.cell_shingles),
                ),
            )
            .withColumn(
                "joined", F.expr("explode(array_distinct(array(slice, slice div 2)))")
            )
            .selectExpr(
                "struct(shingle, joined) as tile",
                "true as in_tree",
                "class_id as label",
                "text",
            )
        )

    def _tiles(self, texts: DataFrame) -> DataFrame:
        """Build a tile per pair of cells sharing a prefix shingle, unless both are ``settled`` for that shingle."""
        members = self._cells(texts)
        cell_postings, n_postings = store(
            members.selectExpr("cell", "inline(postings)")
            .groupBy("shingle", "cell")
            .agg(
                F.bool_or("indexed").alias("indexed"),
                F.bool_and("settled").alias("settled"),
            )
        )
        probe_postings = cell_postings.filter("not settled").selectExpr(
            "shingle", "cell as seeker", "indexed as seeker_indexed"
        )
        tile_cells = (
            join_dimension(
                cell_postings, probe_postings, ["shingle"], "cell", rows=n_postings
            )
            .filter("indexed or seeker_indexed")
            .selectExpr(
                "least(cell, seeker) as probe", "greatest(cell, seeker) as tree"
            )
            .distinct()
            .withColumn("cell", F.explode(F.array_distinct(F.array("probe", "tree"))))
        )
        cell_texts = self._searchable.select("digest", "text").join(
            members.select("digest", "label", "cell"), "digest"
        )
        tiled = join_lookup(cell_texts, tile_cells, ["cell"], "digest")
        return tiled.selectExpr(
            "struct(probe, tree) as tile", "cell = tree as in_tree", "label", "text"
        )

    def _cells(self, texts: DataFrame) -> DataFrame:
        """Assign a cell to each text that shares a prefix shingle with a text of a different ``label``.

        A text is ``settled`` for a shingle if its label has the most texts containing it, at least ``_SETTLED_TEXTS``.
        """
        postings = texts.select(
            "*", F.posexplode("prefix").alias("place", "shingle")
        ).selectExpr(
            "digest", "label", "n_shingles", "shingle", "place < n_indexed as indexed"
        )
        cross_label_shingles = (
            postings.groupBy("shingle", "label")
            .agg(F.count("*").alias("n"), F.bool_or("indexed").alias("indexed"))
            .groupBy("shingle")
            .agg(
                F.sum("n").alias("holders"),
                F.max_by(
                    "label", F.when(F.col("n") >= _SETTLED_TEXTS, F.col("n"))
                ).alias("leader"),
                F.expr("count(*) > 1 and bool_or(indexed)").alias("contested"),
            )
            .filter("contested")
        )
        bucketed, n_bucketed = store(
            join_lookup(postings, cross_label_shingles, ["shingle"], "digest")
            .withColumn("settled", F.col("label").eqNullSafe(F.col("leader")))
            .groupBy("digest", "label", "n_shingles")
            .agg(
                F.xxhash64(F.max(F.struct("holders", "shingle", "settled"))).alias(
                    "home"
                ),
                F.collect_list(F.struct("shingle", "indexed", "settled")).alias(
                    "postings"
                ),
            )
        )
        bucket_size = F.sum(F.col("n_shingles") + _TEXT_SHINGLES)
        slice_counts = bucketed.groupBy("home").agg(
            F.ceil(bucket_size / self._similarity.cell_shingles).alias("slices")
        )
        sliced = join_dimension(
            bucketed, slice_counts, ["home"], "digest", rows=n_bucketed
        )
        return sliced.withColumn(
            "cell", F.xxhash64("home", F.pmod(F.xxhash64("digest", "home"), "slices"))
        )

    def _search(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        """Collect the texts of each ``tile`` into one row and find the matching pairs within it."""
        config = self._similarity

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in batch["members"]:
                    if edges := list(_find_tile_edges(tile.values, config, spanning)):
                        yield pa.record_batch(
                            list(np.array(edges, np.int64).T), _EDGE_COLUMNS
                        )

        members = F.sort_array(
            F.collect_list(F.struct("in_tree", "label", "text"))
        ).alias("members")
        grouped = (
            tiles.groupBy("tile")
            .agg(members)
            .select("members")
            .filter("size(members) > 1")
        )
        return grouped.mapInArrow(
            search_tiles, ", ".join(f"{name} long" for name in _EDGE_COLUMNS)
        )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate component, preserving all columns.

    Texts without words and rows with a null id match nothing and are retained. Rows with the same id
    and text are deduplicated.
    """
    dropped_id_col = unique_column_name(docs, "dropped_id")
    components = JaccardJoin(docs, config).components()
    dropped_ids = materialize_lookup(
        components.filter("doc_id != component_id").select(
            F.col("doc_id").alias(dropped_id_col)
        )
    )
    unique_docs, duplicates = split_unique_and_duplicates(docs, ["doc_id"])
    if duplicates is not None:
        rows = duplicates.select("doc_id", text_digest(), F.struct("*").alias("row"))
        canonical_row = F.min_by("row", F.xxhash64(F.to_json("row")))
        unique_docs = unique_docs.union(
            rows.groupBy("doc_id", "digest")
            .agg(canonical_row.alias("row"))
            .select("row.*")
        )
    return unique_docs.join(
        dropped_ids, F.col("doc_id") == F.col(dropped_id_col), "left_anti"
    )


def _find_tile_edges(
    members: pa.StructArray, config: SimilarityConfig, spanning: bool
) -> Iterator[tuple[int, ...]]:
    """Yield a tile's verified edges. If ``spanning``, skip pairs already connected by earlier edges.

    Probe-side texts come first in ``members``. A single-cell tile has none and is joined with itself.
    """
    hashes, offsets = compute_shingle_sets(members.field("text"), config.width)
    sets = np.split(hashes, offsets[1:-1])
    sizes = np.diff(offsets)
    vectors = build_count_vectors(
        hashes, sizes, int(np.clip(sizes.mean(), *_GROUP_COUNT_RANGE))
    )
    n_probes = members.field("in_tree").false_count
    labels = members.field("label").to_numpy()
    components = labels.copy()
    for probes, candidates in CountTree(vectors[n_probes:]).search(
        vectors[: n_probes or None], config.percent
    ):
        candidates = candidates + n_probes
        should_verify = (probes < candidates) & (
            components[probes] != components[candidates]
        )
        for left, right in zip(
            probes[should_verify].tolist(), candidates[should_verify].tolist()
        ):
            if components[left] == components[right]:
                continue
            n_shared = np.count_nonzero(
                sets[left].take(sets[left].searchsorted(sets[right]), mode="clip")
                == sets[right]
            )
            if meets_jaccard_threshold(
                n_shared, sizes[left], sizes[right], config.percent
            ):
                yield *sorted([labels[left], labels[right]]), n_shared, sizes[
                    left
                ] + sizes[right] - n_shared
                if spanning:
                    components[components == components[right]] = components[left]
