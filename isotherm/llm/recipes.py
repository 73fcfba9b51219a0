"""Production settings for the steps shared by the standalone jobs and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.encoding import resolve_tokenizer_path
from isotherm.llm.packing import build_document_examples, pack_examples
from isotherm.llm.toxicity import ToxicityModel, fit_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each segment's placement, token ``ids`` and checksum."""
    segments = pack_examples(
        build_document_examples(docs),
        ["doc_id"],
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
    )
    return segments.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) as ids_crc32",
        "example_tokens as doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the toxicity model, excluding labels in the 20% holdout set."""
    return fit_toxicity(docs, labels.filter(~is_held_out()))


def is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
