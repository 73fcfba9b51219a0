"""Test that every pipeline stage is applied and clean documents are preserved. All texts are synthetic."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from isotherm.llm.arrays import CHUNK_BYTES
from isotherm.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    WORDS,
    documents,
    encode,
    unpack_token_ids,
    generate_text,
    normalize_rows,
)


def write_inputs(spark, input_dir, rows, labels, benchmark_items):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_local_dataframe(
        spark, benchmark_items, "item_id long, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_only_targeted_rows(spark, tmp_path):
    clean = [(i, generate_text(60, i)) for i in range(120)]
    toxic = [
        (200 + i, f"{generate_text(40, -i)} you stupid idiot") for i in range(1, 41)
    ]
    duplicates = [(300, clean[0][1]), (301, f"{clean[1][1]} indeed")]
    contaminated = [(400, f"{generate_text(30, 'before')} {generate_text(12, 'item')}")]
    with_pii = [(500, "write to someone@mail.example today")]
    labels = [
        *[(doc_id, 0) for doc_id, _ in clean],
        *[(doc_id, 1) for doc_id, _ in toxic[:30]],
    ]
    rows = [*clean, *toxic, *duplicates, *contaminated, *with_pii, *EDGE_CASE_ROWS]
    base_dir = write_inputs(
        spark, tmp_path, rows, labels, [(1, generate_text(12, "item"))]
    )
    segments = corpus_pipeline.run(spark, base_dir, base_dir).collect()

    masked = [*clean, (500, "write to <EMAIL> today"), *set(EDGE_CASE_ROWS)]
    expected_by_stage = {
        "toxicity": [*clean, *duplicates, *contaminated, *with_pii, *EDGE_CASE_ROWS],
        "near_duplicates": [*clean, *contaminated, *with_pii, *set(EDGE_CASE_ROWS)],
        "decontamination": [*clean, *with_pii, *set(EDGE_CASE_ROWS)],
        "personal_data": masked,
    }
    for stage, expected in expected_by_stage.items():
        output_df = spark.read.parquet(f"{base_dir}/corpus_pipeline/{stage}")
        assert (
            output_df.dtypes
            == spark.read.parquet(f"{base_dir}/documents.parquet").dtypes
        )
        assert normalize_rows(
            output_df.select("doc_id", "text").collect()
        ) == normalize_rows(expected), stage
        assert output_df.filter("not n_chars <=> length(text)").isEmpty()
    assert sum(segment.length for segment in segments) == sum(
        len(encode(WORDS, text)) + 1 for _, text in masked
    )
    assert [
        unpack_token_ids(segment.ids) for segment in segments if segment.doc_id == 500
    ] == [[*encode(WORDS, masked[120][1]).ids, 2]]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], [])).count()
        == 0
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    session = spark.newSession()
    docs_df = session.range(0, 600, 1, 1).selectExpr(
        "id as doc_id", "repeat('word ', 4000) as text"
    )
    masked_df = corpus_pipeline.mask_personal_data(session, docs_df, "")
    batch_sizes_df = masked_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n long",
    )
    max_bytes, total_bytes = batch_sizes_df.agg(F.max("n"), F.sum("n")).first()
    assert max_bytes <= CHUNK_BYTES and total_bytes >= 600 * 20_000
