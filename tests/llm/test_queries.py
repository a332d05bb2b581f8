"""Test the corpus jobs and pipeline on sample tables against SQL, brute-force references and held-out labels."""

from __future__ import annotations

import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.llm.test_near_dedup import compute_expected_clusters, apply_random_edits
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    read_table_rows,
)
from trailflow.llm import queries, queries_sql
from trailflow.llm.__main__ import JOBS
from trailflow.queries.__main__ import parse_arguments, run
from trailflow.storage import materialize, create_small_dataframe


@pytest.fixture(scope="module")
def texts(race_dir) -> list[tuple]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(race_dir, "documents")
    ]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES_SQL),
        (queries.archived_pages, queries_sql.ARCHIVED_PAGES_SQL),
        (queries.quality_verdicts, queries_sql.TEXT_MEASURES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, race_dir, job, statement):
    expected = pa.table(connect_duckdb(race_dir).sql(statement))
    assert_same_rows(job(spark, race_dir).select(expected.column_names), expected)


def test_ngram_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, race_dir, texts
):
    connection = connect_duckdb(race_dir)
    folds = [
        {"doc_id": doc_id, "held_out": zlib.crc32(b"%d" % doc_id) % 7 == 2}
        for doc_id, _ in texts
    ]
    connection.register("folds", pa.Table.from_pylist(folds))
    expected = pa.table(connection.sql(queries_sql.UNIGRAM_SCORES_SQL))
    scores = queries.language_model_scores(spark, race_dir).toArrow()
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.to_pandas().query("held_out")
    assert (held_out.score > held_out.base_score).mean() > 0.9


def test_classifier_predicts_held_out_quality_labels(spark, race_dir):
    labels_df = queries.read_corpus_table(spark, race_dir, "labels")
    scores = (
        queries.quality_scores(spark, race_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (scores.predicted == scores.quality).groupby(
        scores.quality
    ).mean().min() > 0.9


def test_log_ratio_separates_low_and_high_quality_docs(spark, race_dir):
    labels_df = queries.read_corpus_table(spark, race_dir, "labels")
    results = (
        queries.quality_verdicts(spark, race_dir)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        results.query("quality == 1").kept.all()
        and results.query("quality == 0").kept.mean() < 0.1
    )


def test_tokens_decode_to_original_text(spark, race_dir, texts):
    expected = [
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in texts
    ]
    assert_same_rows(
        queries.token_round_trip(spark, race_dir).select("doc_id", "decoded_sha256"),
        expected,
    )


def test_packed_sequences_cover_documents_without_padding(spark, race_dir, texts):
    sequences = queries.packed_sequences(spark, race_dir).toPandas()
    by_document = sequences.groupby("doc_id")
    assert (
        len(by_document) == len(texts)
        and (by_document.length.sum() == by_document.doc_tokens.max()).all()
    )
    assert (
        sequences.sequence_id.is_unique
        and not (sequences.length & (sequences.length - 1)).any()
    )


def test_near_duplicates_match_brute_force(spark, race_dir, texts):
    assert_same_rows(
        queries.near_duplicates(spark, race_dir), compute_expected_clusters(texts)
    )


def test_cli_runs_job_by_name_and_writes_to_output_dir(
    spark, small_dir, tmp_path, capsys
):
    options = parse_arguments(
        ["archived_pages", "--data", small_dir, "--output", str(tmp_path)], JOBS
    )
    run(spark, options, JOBS)
    assert "response" in capsys.readouterr().out and list(
        (tmp_path / "seekable").glob("*.warc.gz.idx")
    )


def write_labels(spark, data_dir: Path, high_quality_ids: list[int]) -> str:
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in high_quality_ids], "doc_id long, quality int"
    )
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_pipeline_stages_produce_expected_rows_and_preserve_schema(spark, tmp_path):
    clean_rows = [(doc_id, generate_text(doc_id, 150)) for doc_id in range(100, 160)]
    low_quality_rows = [
        (doc_id, generate_text(doc_id, 900).upper().replace(" ", "### "))
        for doc_id in range(200, 210)
    ]
    # The email address is synthetic test data.
    injected_rows = [
        (300, clean_rows[0][1].capitalize()),
        (301, apply_random_edits(clean_rows[1][1], 0, 1)),
        (302, generate_text(9, 90) + " a@b.example"),
    ]
    docs = make_docs_df(
        spark, [*EDGE_CASE_DOCS, *clean_rows, *low_quality_rows, *injected_rows]
    ).withColumn("n_chars", F.length("text").cast("long"))
    data_dir = write_labels(spark, tmp_path, [8, *range(100, 130)])
    schema = docs.dtypes

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs = docs, materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == schema
        dropped_ids[name] = sorted(
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        )
    assert dropped_ids == {
        "quality_rules": [*range(8), *range(200, 210)],
        "exact_dedup": [20, 22, 100],
        "near_dedup": [301],
        "pii": [],
    }
    redacted_text = generate_text(9, 90) + " <EMAIL>"
    assert collect_sorted_rows(
        docs.where("doc_id = 302").select("text", "n_chars")
    ) == [(redacted_text, len(redacted_text))]
    sequences_df = corpus_pipeline.pack_sequences(spark, docs, data_dir)
    assert_same_rows(sequences_df.select("doc_id").distinct(), docs.select("doc_id"))


def test_pipeline_returns_no_sequences_for_empty_input(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, write_labels(spark, tmp_path, [])).count() == 0


def test_pipeline_restores_session_config(spark, small_dir):
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, small_dir).count() > 0
    assert session.conf.getAll == original_conf
