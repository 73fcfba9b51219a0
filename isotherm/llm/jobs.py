"""Corpus jobs. Each applies one operator to a full input table and returns a report of the results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.attribution import attribute_tokens
from isotherm.llm.decontamination import build_contamination_report
from isotherm.llm.encoding import resolve_tokenizer_path
from isotherm.llm.frames import read_corpus, whole_text
from isotherm.llm.identifiers import PII_KINDS
from isotherm.llm.jaccard_join import JaccardJoin
from isotherm.llm.packing import (
    SequenceLimits,
    build_conversation_examples,
    pack_examples,
)
from isotherm.llm.recipes import (
    BYTE_TOKENIZER,
    is_held_out,
    pack_documents,
    fit_toxicity_model,
)
from isotherm.llm.sanitisation import sanitise
from isotherm.llm.shuffle import shuffle_into_shards, write_shards
from isotherm.llm.token_store import write_token_store
from isotherm.llm.toxicity import TOXICITY_THRESHOLD
from isotherm.llm.wrappers import extract_main_text
from isotherm.sources.outputs import Workspace, materialize

NUM_SHARDS = 24

# Cap loss tokens at half of each instruction sequence so that no batch dominates the loss.
INSTRUCTION_LIMITS = SequenceLimits(tokens=4096, segments=32, loss_tokens=2048)


def near_duplicate_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents transitively by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin(read_corpus(spark, input_dir, "documents")).components()


def packed_documents(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the placement of each segment."""
    return pack_documents(
        read_corpus(spark, input_dir, "documents"), tokenizer_dir
    ).drop("ids")


def packed_conversations(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack conversations for instruction tuning, with loss on assistant turns only."""
    examples = materialize(
        build_conversation_examples(read_corpus(spark, input_dir, "conversations"))
    )
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    segments = pack_examples(
        examples, ["conv_id", "part"], tokenizer_path, INSTRUCTION_LIMITS
    )
    return segments.withColumn("ids_crc32", F.crc32("ids")).drop("ids", "loss_mask")


def wavelet_token_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as wavelet matrices, then read them back and return a summary row per document."""
    store_dir = Workspace(spark, "wavelet_token_store", output_dir).folder
    docs = read_corpus(spark, input_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    stored_docs = write_token_store(docs, store_dir, tokenizer_path).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    shards: int = NUM_SHARDS,
) -> DataFrame:
    """Write shuffled documents to shards of equal row counts, then read back a summary row per document.

    ``law`` is always 'rows'. Changing the shard count redistributes all rows, so ``grown_shard`` is null.
    """
    shuffled = shuffle_into_shards(read_corpus(spark, input_dir, "documents"), shards)
    return write_shards(
        shuffled, Workspace(spark, "shuffled_shards", output_dir).path("shards")
    ).select(
        "doc_id",
        (F.octet_length(whole_text()).cast("long") + 8).alias("size"),
        F.crc32(whole_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def section_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens in each document's lead sentence and paragraphs, assigning boundary tokens by largest overlap."""
    return attribute_tokens(
        read_corpus(spark, input_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )


def main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page using the wrapper induced for its host."""
    texts = extract_main_text(read_corpus(spark, input_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity. ``held_out`` labels are excluded from training, for use in evaluation."""
    docs = read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    scored = fit_toxicity_model(docs, read_corpus(spark, input_dir, "labels")).score(
        docs
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    docs, benchmark = (
        read_corpus(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "n_hit > 0 as contaminated",
    )


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each document's personal identifiers, and the terms that could reveal them, as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(
        read_corpus(spark, input_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
