"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labelled texts, so the model works in any language they cover. The trees
are trained on most of those texts, and the rest are held out to calibrate the output to a probability.
A score depends only on the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.arrays import (
    byte_lengths,
    iter_chunks,
    concat_ranges,
    slice_by_size,
    split_words,
)
from isotherm.llm.frames import (
    select_id_and_text,
    limit_arrow_batch_size,
    materialize_lookup,
    store,
    text_digest,
    whole_text,
)
from isotherm.llm.shingles import compute_shingle_sets
from isotherm.llm.toxicity_features import (
    STRENGTH_THRESHOLDS,
    Lexicon,
    compute_dense_features,
    entry_strength,
    extract_stems,
    extract_terms,
)
from isotherm.schema import SEED
from isotherm.session import checkpoint, create_local_dataframe
from isotherm.sources.outputs import materialize

TOXICITY_THRESHOLD = 0.5

# One in this many examples is held out from tree training and used for calibration.
_CALIBRATION_INTERVAL = 4

_ROWS_PER_PARTITION = 10_000

# Bottom-k MinHash settings for near-duplicate detection: hashes per text and words per shingle.
_DEDUP_NUM_HASHES = 6
_DEDUP_SHINGLE_WIDTH = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits.

    Training uses at most ``max_texts`` distinct labelled texts, sampled by hash. The lexicon keeps the
    ``max_entries`` strongest entries. These two limits bound all data that is collected or broadcast.
    """

    max_texts: int = 50_000
    max_entries: int = 50_000
    trees: int = 15
    depth: int = 3
    rate: float = 0.2
    leaf_texts: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Predicts ``base_rate`` for every text if training data lacked either class."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column: the probability that the whole text is toxic.

        Rows are scored independently, so duplicates and nulls in other columns have no effect.
        Null text is treated as empty.
        """
        docs = docs.drop("score")
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.base_rate))
        features_df = docs.select(
            F.struct("*").alias("row"),
            _feature_vector(docs.sparkSession, self.lexicon, whole_text()),
        )
        return self.calibration.transform(
            _with_toxic_probability(self.trees, features_df)
        ).select("row.*", "score")

    def drop_toxic(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with their original columns."""
        scored_df = self.score(docs.select(F.struct("*").alias("document"), "text"))
        return scored_df.filter(F.col("score") < threshold).select("document.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other values and labels with no matching document are ignored. Exact and near duplicates count once,
    and a text is toxic if any of its labels is 1. With no labels, every score is 0.
    """
    limit_arrow_batch_size(docs.sparkSession)
    spark = docs.sparkSession
    examples = _drop_near_duplicate_examples(
        _sample_labelled_texts(docs, labels, config.max_texts)
    )
    is_calibration = F.pmod(F.xxhash64("digest"), F.lit(_CALIBRATION_INTERVAL)) == 0
    n_texts, base_rate, train_toxic_rate = examples.agg(
        F.count("*"), F.avg("label"), F.avg(F.when(~is_calibration, F.col("label")))
    ).first()
    if train_toxic_rate in (None, 0, 1):
        return ToxicityModel(base_rate or 0.0)

    lexicon = _learn_lexicon(examples, base_rate, config.max_entries)
    # Partition and sort by content digest so the trees don't depend on input order or partitioning.
    features_df = checkpoint(
        examples.select(
            "digest",
            "label",
            _feature_vector(spark, lexicon, F.col("text"), F.col("label")),
        )
        .repartition(math.ceil(n_texts / _ROWS_PER_PARTITION), "digest")
        .sortWithinPartitions("digest")
    )
    gbt_model = GBTClassifier(
        maxIter=config.trees,
        maxDepth=config.depth,
        stepSize=config.rate,
        minInstancesPerNode=config.leaf_texts,
        maxBins=128,
        seed=SEED,
    ).fit(
        features_df.filter(~is_calibration).coalesce(
            math.ceil(n_texts / _ROWS_PER_PARTITION)
        )
    )

    # Anchor both endpoints so the scale spans 0 to 1 even with a small calibration set.
    endpoints_df = create_local_dataframe(
        spark, [(0.0, 0), (1.0, 1)], "chance double, label int"
    )
    calibration_df = (
        _with_toxic_probability(gbt_model, features_df.filter(is_calibration))
        .select("chance", "label")
        .union(endpoints_df)
    )
    calibration_model = IsotonicRegression(
        featuresCol="chance", predictionCol="score"
    ).fit(calibration_df)
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration_model)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Return ``digest``, ``label`` and ``text`` for up to ``max_texts`` distinct labelled texts.

    Digests are sampled first, so only the sampled texts are shuffled.
    """
    doc_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").try_cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter("label in (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    texts_df = select_id_and_text(docs).withColumn("digest", text_digest())
    distinct_df, n_distinct = store(
        texts_df.drop("text")
        .join(doc_labels, "doc_id")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    # Digests are uniform, so a cutoff keeps the smallest ones while reducing input to the final top-k task.
    cutoff = math.ceil((2 * max_texts + 100) / max(n_distinct, 1) * 2**48)
    candidates_df = distinct_df.filter(
        F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long")
        < min(cutoff, 2**48)
    )
    sampled_df = materialize_lookup(candidates_df.orderBy("digest").limit(max_texts))
    return materialize(
        texts_df.join(sampled_df, ["doc_id", "digest"])
        .select("digest", "label", "text")
        .distinct()
    )


def _drop_near_duplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near duplicates. Otherwise every rare word in a toxic text with many variants would look toxic."""
    hashes_df = materialize(
        examples.select("digest", "text").mapInArrow(
            _min_shingle_hashes, "digest binary, shingle long"
        )
    )
    first_per_shingle = hashes_df.groupBy("shingle").agg(
        F.min(F.xxhash64("digest")).alias("first")
    )
    duplicate_fraction = F.avg(
        (F.xxhash64("digest") != F.col("first")).cast("int")
    ).alias("repeated")
    duplicates_df = (
        hashes_df.join(first_per_shingle, "shingle")
        .groupBy("digest")
        .agg(duplicate_fraction)
        .filter("repeated >= 0.5")
    )
    return examples.join(materialize_lookup(duplicates_df), "digest", "left_anti")


def _min_shingle_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        hashes, offsets = compute_shingle_sets(chunk["text"], _DEDUP_SHINGLE_WIDTH)
        sketch_sizes = np.minimum(np.diff(offsets), _DEDUP_NUM_HASHES)
        digests = chunk["digest"].take(np.repeat(np.arange(len(chunk)), sketch_sizes))
        yield pa.record_batch(
            {
                "digest": digests,
                "shingle": hashes[concat_ranges(offsets[:-1], sketch_sizes)].view(
                    np.int64
                ),
            }
        )


def _learn_lexicon(examples: DataFrame, base_rate: float, max_entries: int) -> Lexicon:
    counts_df = examples.mapInArrow(
        _count_entry_occurrences, "entry string, uses long, toxic long"
    )
    totals_df = counts_df.groupBy("entry").agg(
        F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    )
    # Keep an entry if its leave-one-out strength for a non-toxic training text would reach the threshold.
    max_strength = entry_strength(
        F.col("toxic"), F.greatest(F.col("uses") - 1, "toxic", F.lit(1)), base_rate
    )
    top_entries = (
        totals_df.filter(max_strength >= STRENGTH_THRESHOLDS[0])
        .orderBy(max_strength.desc(), "entry")
        .limit(max_entries)
        .toArrow()
    )
    return Lexicon(
        top_entries["entry"].combine_chunks(),
        top_entries["uses"].to_numpy(),
        top_entries["toxic"].to_numpy(),
        base_rate,
    )


def _count_entry_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        terms = extract_terms(split_words(chunk["text"])).distinct()
        toxic_codes = terms.codes[chunk["label"].to_numpy()[terms.owners] == 1]
        total_counts, toxic_counts = (
            np.bincount(codes, minlength=len(terms.vocabulary))
            for codes in (terms.codes, toxic_codes)
        )
        for entries in (terms.vocabulary, *extract_stems(terms.vocabulary)):
            counts = pa.table(
                {"entry": entries, "uses": total_counts, "toxic": toxic_counts}
            ).filter(byte_lengths(entries) > 0)
            totals = counts.group_by("entry", use_threads=False).aggregate(
                [("uses", "sum"), ("toxic", "sum")]
            )
            yield from totals.rename_columns(counts.column_names).to_batches()


def _feature_vector(
    spark: SparkSession, lexicon: Lexicon, text_col: Column, *label_cols: Column
) -> Column:
    limit_arrow_batch_size(spark)
    broadcast_lexicon = spark.sparkContext.broadcast(vars(lexicon))

    @F.arrow_udf("array<double>")
    def extract_features(*columns: pa.Array) -> pa.Array:
        texts, *label_arrays = columns
        feature_chunks = [
            compute_dense_features(
                texts[rows],
                Lexicon(**broadcast_lexicon.value),
                *[labels[rows].to_numpy() for labels in label_arrays],
            )
            for rows in slice_by_size(byte_lengths(texts))
        ]
        matrix = np.concatenate(
            [np.column_stack(list(chunk.values())) for chunk in feature_chunks]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
        )

    return array_to_vector(extract_features(text_col, *label_cols)).alias("features")


def _with_toxic_probability(
    gbt_model: GBTClassificationModel, df: DataFrame
) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "chance", vector_to_array("probability")[1]
    )
