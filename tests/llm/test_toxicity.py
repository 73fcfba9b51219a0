"""Test that the toxicity model detects held-out toxic texts. The insults here are synthetic test data."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from isotherm.llm import jobs, recipes
from isotherm.llm.frames import read_corpus
from isotherm.llm.toxicity import TrainingConfig, fit_toxicity
from isotherm.llm.toxicity_features import Lexicon, compute_dense_features
from isotherm.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, normalize_rows
from tests.support import data_dir, to_sorted_pandas

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(doc_id):
    """Generate a text. Every fifth ID gets two variants of an insult that is not in any static lexicon."""
    insults = f" zorvak{'aeiou'[doc_id % 4]} and Zorvakix!" * (doc_id % 5 == 0)
    return f"{generate_text(30, doc_id)}{insults} {generate_text(10, -doc_id)}"


@pytest.fixture(scope="module")
def model(spark):
    near_duplicates = [
        (doc_id, f"{generate_text(100, 'family')} quiet zorvaka zorvakix n{doc_id}")
        for doc_id in range(500, 530)
    ]
    docs_df = documents(
        spark,
        [
            *[(doc_id, make_synthetic_text(doc_id)) for doc_id in range(400)],
            *near_duplicates,
            *EDGE_CASE_ROWS,
        ],
    )
    labels = [
        *[(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)],
        *[(doc_id, 1) for doc_id, _ in near_duplicates],
    ]
    edge_case_labels = [
        (0, 1),
        (1, None),
        (None, 1),
        (900, 0),
        (904, 0),
        (905, 7),
        (999, 1),
    ]
    return fit_toxicity(
        docs_df,
        create_local_dataframe(spark, [*labels, *edge_case_labels], LABELS_SCHEMA),
        TrainingConfig(max_texts=350, trees=4),
    )


def test_features_capture_obfuscation_and_second_person_proximity():
    texts = pa.array(["You are an 1d10t!!", "idiot", "you", "STOP SHOUTING now", ""])
    features = compute_dense_features(
        texts, Lexicon(pa.array([], pa.string()), np.zeros(0), np.zeros(0), 0.1)
    )
    assert features["term_density_0.85"].tolist() == [0.25, 1, 0, 0, 0]
    assert features["nearness"].tolist() == [1 / 3, 0, 0, 0, 0]
    assert features["disguised"].tolist() == [0.25, 0, 0, 0, 0]
    assert features["shouted"].tolist() == [0, 0, 0, 2 / 3, 0]
    assert features["exclamations"].tolist() == [2 / 18, 0, 0, 0, 0]


def test_training_features_use_leave_one_out_lexicon_counts():
    lexicon = Lexicon(pa.array(["zor-"]), np.array([3]), np.array([3]), 0.1)
    texts = pa.array(["zora zorb zorc zorc"])
    assert compute_dense_features(texts, lexicon)["term_or_stem_density_0.4"] == 1
    assert (
        compute_dense_features(texts, lexicon, labels=np.array([1]))[
            "term_or_stem_density_0.4"
        ]
        == 0
    )


def test_drops_unseen_toxic_texts_and_preserves_edge_case_rows(spark, model):
    rows = [(doc_id, make_synthetic_text(doc_id)) for doc_id in range(1000, 1100)]
    docs_df = documents(spark, [*rows, *EDGE_CASE_ROWS])
    clean_df = model.drop_toxic(docs_df)
    assert clean_df.columns == docs_df.columns
    assert normalize_rows(row[:2] for row in clean_df.collect()) == normalize_rows(
        [*[row for row in rows if row[0] % 5], *EDGE_CASE_ROWS]
    )
    assert (
        model.score(docs_df).where("score between 0 and 1").count() == docs_df.count()
    )
    assert model.score(documents(spark, [])).count() == 0


def test_lexicon_excludes_benign_words_from_toxic_near_duplicates(model):
    entries = model.lexicon.entries.to_pylist()
    assert "zorvakix" in entries and "quiet" not in entries


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(903, 1)], 1.0)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scored_df = fit_toxicity(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA)
    ).score(docs_df)
    assert [row.score for row in scored_df.select("score").collect()] == [score] * len(
        EDGE_CASE_ROWS
    )


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, monkeypatch):
    def fit_spy(docs, labels):
        training_ids.update(row.doc_id for row in labels.collect())
        return fit_toxicity(docs, labels)

    training_ids, input_dir = set(), data_dir("sf0.1")
    monkeypatch.setattr(recipes, "fit_toxicity", fit_spy)
    scored_df = jobs.toxicity_scores(spark, input_dir).where("held_out")
    holdout = to_sorted_pandas(
        scored_df.join(read_corpus(spark, input_dir, "labels"), "doc_id"), "doc_id"
    )
    true_positives = (holdout.predicted * holdout.toxic).sum()
    assert training_ids and training_ids.isdisjoint(holdout.doc_id)
    assert (
        true_positives / holdout.toxic.sum() > 0.88
        and true_positives / holdout.predicted.sum() > 0.95
    )
    assert (
        abs(holdout.score.mean() - holdout.toxic.mean()) < 0.015
        and ((holdout.score - holdout.toxic) ** 2).mean() < 0.015
    )
