"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. The first four preserve the input schema, including extra
columns, and handle edge-case rows as the underlying operator does. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import cli
from isotherm.llm.decontamination import drop_contaminated
from isotherm.llm.frames import read_corpus
from isotherm.llm.jaccard_join import drop_near_duplicates
from isotherm.llm.recipes import pack_documents, fit_toxicity_model
from isotherm.llm.sanitisation import sanitise
from isotherm.sources.outputs import Workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model fitted on the ``labels`` table. Null text is treated as empty."""
    return fit_toxicity_model(docs, read_corpus(spark, sf_dir, "labels")).drop_toxic(
        docs
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates.

    Rows with no words or no id are not clustered.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram, or an entire shorter item, with the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that reveal them. Keep all rows and update ``n_chars`` where the text changes."""
    masked = sanitise(docs.select(F.struct("*").alias("document"), "text"))
    updated_doc = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("spans") > 0, F.length("text")).otherwise(
            F.col("document.n_chars")
        )
        updated_doc = updated_doc.withField("n_chars", length)
    return masked.select(updated_doc.alias("document")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row and pack its chunks into 4,096-token sequences. Null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to Parquet for the next stage to read."""
    workspace = Workspace(spark, "corpus_pipeline", output_dir)
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = workspace.write(name, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
