"""Vector bin packing of training examples using the dot-product heuristic (Panigrahy et al. 2011).

Each sequence is a bin with three capacities: tokens, segments and loss tokens. Segments are
hash-partitioned into bounded-size pools, each a uniform sample of the corpus, and packed independently.
A pool fills about a thousand sequences, so its final, partially filled sequence wastes little space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    pack_binary,
    slice_by_size,
)
from isotherm.llm.encoding import EOS_TOKEN_ID, CachingEncoder, broadcast_encoder
from isotherm.llm.frames import (
    estimate_partition_count,
    hash_rows,
    select_id_and_text,
    limit_arrow_batch_size,
    whole_text,
)
from isotherm.schema import SEED

POOL_BYTES = 12 << 20

# Fixed per-example overhead that caps the examples per pool, since packing is quadratic in the segment count.
_EXAMPLE_BYTES = 1024

_PIECE_SCHEMA = "start long, length long, loss_tokens long, example_tokens long, ids binary, loss_mask binary"
_PLACEMENT_SCHEMA = "sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for one packed sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def build_document_examples(docs: DataFrame) -> DataFrame:
    """Convert each document to a single-turn example with loss on all tokens. Null text is treated as empty."""
    return select_id_and_text(docs).select(
        "doc_id", F.array(F.struct("text", F.lit(True).alias("learn"))).alias("turns")
    )


def build_conversation_examples(
    turns: DataFrame, loss_roles: Sequence[str] = ("assistant",), max_turns: int = 256
) -> DataFrame:
    """Convert each conversation to an example with loss only on turns from ``loss_roles``.

    A new ``part`` starts every ``max_turns`` turn numbers to bound example size. Duplicate turns are
    resolved by taking the minimum by role and text. Rows with a null ``conv_id`` or ``turn`` are
    dropped. Null text is treated as empty, and turns with a null role are excluded from the loss.
    """
    grouped_turns = turns.dropna(subset=["conv_id", "turn"]).groupBy("conv_id", "turn")
    unique_turns = grouped_turns.agg(
        F.min(F.struct("role", whole_text())).alias("said")
    )
    has_loss = F.coalesce(F.col("said.role").isin(*loss_roles), F.lit(False)).alias(
        "learn"
    )
    return unique_turns.groupBy(
        "conv_id", F.floor(F.col("turn") / max_turns).alias("part")
    ).agg(
        F.sort_array(F.collect_list(F.struct("turn", "said.text", has_loss))).alias(
            "turns"
        )
    )


def pack_examples(
    examples: DataFrame,
    keys: Sequence[str],
    tokenizer_path: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_token_id: int = EOS_TOKEN_ID,
    pool_bytes: int = POOL_BYTES,
    seed: int = SEED,
) -> DataFrame:
    """Tokenize examples and pack them into sequences that satisfy all ``limits``. Return one row per segment.

    ``examples`` must have ``keys`` and ``turns``, as produced by the two builders above; other columns are
    ignored. ``eos_token_id`` is appended to each turn, so an empty text yields a one-token segment. An
    example is split only if it exceeds a limit on its own. Duplicate rows and null keys are packed
    normally, ``seed`` breaks ties, and empty input produces empty output.

    Each row has ``keys``, the segment's ``start`` within the example, ``length``, ``loss_tokens``,
    ``example_tokens``, ``ids`` (four bytes per token, little-endian), ``loss_mask`` (one byte per token),
    ``sequence_id`` and the ``offset`` within that sequence. Sequence ids are unique but not consecutive.
    """
    limit_arrow_batch_size(examples.sparkSession)
    examples = examples.select(*keys, "turns")
    size_bytes = F.expr(
        f"aggregate(turns, {_EXAMPLE_BYTES}L, (total, turn) -> total + octet_length(turn.text))"
    )
    n_pools = estimate_partition_count(examples, size_bytes, pool_bytes)
    get_encoder = broadcast_encoder(examples.sparkSession, tokenizer_path)
    rows = hash_rows(examples, keys, seed).select(
        F.struct(*[F.col("row")[key].alias(key) for key in keys]).alias("key"),
        "row_hash",
        "row.turns",
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte_offsets = lengths_to_offsets(
                byte_lengths(batch["turns"].flatten().field("text"))
            )
            for row_slice in slice_by_size(np.diff(byte_offsets[_turn_offsets(batch)])):
                yield _encode_and_split(
                    batch[row_slice], get_encoder(), limits, eos_token_id
                )

    segments = rows.mapInArrow(
        encode_batches, _extend_schema(rows.drop("turns"), _PIECE_SCHEMA)
    )
    pooled = segments.withColumn(
        "pool", F.pmod(F.xxhash64("row_hash", "start"), F.lit(n_pools))
    )
    packed = pooled.groupBy("pool").applyInArrow(
        _make_pool_packer(limits), _extend_schema(pooled, _PLACEMENT_SCHEMA)
    )
    return packed.select(
        "key.*", *StructType.fromDDL(f"{_PIECE_SCHEMA}, {_PLACEMENT_SCHEMA}").names
    )


def assemble_sequences(
    segments: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence with ``segment_lengths`` and full-length, zero-padded ``ids`` and ``loss_mask``."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    concat_template = "rpad(aggregate(pieces.{0}, X'', (whole, part) -> concat(whole, part)), {1}, X'00') as {0}"
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .selectExpr(
            "sequence_id",
            concat_template.format("ids", 4 * limits.tokens),
            concat_template.format("loss_mask", limits.tokens),
            "pieces.length as segment_lengths",
        )
    )


def pack_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset along the first dimension. Items are the columns of ``demands``.

    Bins are filled one at a time until no item fits. Each step picks the item whose demand has the largest
    dot product with the remaining capacity, both normalized by bin capacity. Dimensions are weighted by
    total demand, so the scarcest resource dominates. Ties go to the first item.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError("an item exceeds the capacity of an empty bin")
    normalized = demands / capacity[:, None]
    weighted_demands = (
        normalized * normalized.sum(axis=1, keepdims=True) / capacity[:, None]
    )
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    bin_id = 0
    while unassigned.any():
        remaining = capacity.copy()
        candidates = np.flatnonzero(unassigned)
        while len(candidates):
            item = candidates[
                np.einsum(
                    "d,di->i", remaining, weighted_demands.take(candidates, axis=1)
                ).argmax()
            ]
            bins[item], offsets[item], unassigned[item] = (
                bin_id,
                capacity[0] - remaining[0],
                False,
            )
            remaining -= demands[:, item]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
                & (candidates != item)
            ]
        bin_id += 1
    return bins, offsets


def _make_pool_packer(limits: SequenceLimits) -> Callable[[pa.Table], pa.Table]:
    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("row_hash", "ascending"), ("start", "ascending")])
        lengths = pool["length"].to_numpy()
        demands = np.stack(
            [lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()]
        )
        bins, offsets = pack_by_dot_product(demands, np.array(astuple(limits)))
        sequence_ids = pool["pool"].to_numpy() << 32 | bins
        return pool.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    return pack_pool


def _encode_and_split(
    examples: pa.RecordBatch,
    encoder: CachingEncoder,
    limits: SequenceLimits,
    eos_token_id: int,
) -> pa.RecordBatch:
    """Tokenize examples and split each into the longest segments that fit an empty sequence."""
    turns = examples["turns"].flatten()
    encoded = encoder.encode(turns.field("text")).ended_by(eos_token_id)
    loss_mask = np.repeat(
        turns.field("learn").to_numpy(zero_copy_only=False), np.diff(encoded.bounds)
    )
    loss_cumsum = lengths_to_offsets(loss_mask)
    example_offsets = encoded.bounds[_turn_offsets(examples)]
    split_points, example_indices = [0], []
    for example_idx, stop in enumerate(example_offsets[1:].tolist()):
        while split_points[-1] < stop:
            loss_stop = (
                loss_cumsum.searchsorted(
                    loss_cumsum[split_points[-1]] + limits.loss_tokens, "right"
                )
                - 1
            )
            split_points.append(min(stop, split_points[-1] + limits.tokens, loss_stop))
            example_indices.append(example_idx)
    split_points = np.array(split_points)
    example_indices = np.array(example_indices, np.int64)
    return pa.record_batch(
        {
            "key": examples["key"].take(example_indices),
            "row_hash": examples["row_hash"].take(example_indices),
            "start": split_points[:-1] - example_offsets[example_indices],
            "length": np.diff(split_points),
            "loss_tokens": np.diff(loss_cumsum[split_points]),
            "example_tokens": np.diff(example_offsets)[example_indices],
            "ids": pack_binary(encoded.ids, split_points),
            "loss_mask": pack_binary(loss_mask.view(np.uint8), split_points),
        }
    )


def _turn_offsets(examples: pa.RecordBatch) -> np.ndarray:
    return lengths_to_offsets(examples["turns"].value_lengths().to_numpy())


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
