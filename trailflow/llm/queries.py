"""Corpus jobs. Each takes a SparkSession and a directory containing the tables as ``<table>.parquet``.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality`` (0 or 1) for some documents;
``pages`` has ``page_id``, ``url`` and ``html``. Where a job returns digests, the underlying operator returns the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.llm import byte_bpe, kneser_ney, pii, quality_rules, warc
from trailflow.llm.corpus import filter_by_ids
from trailflow.llm.exact_dedup import find_exact_duplicates
from trailflow.llm.near_dedup import cluster_near_duplicates
from trailflow.llm.packing import pack
from trailflow.llm.pii_candidates import HIGH_CONFIDENCE_KINDS
from trailflow.llm.pii_examples import generate_synthetic_examples
from trailflow.llm.subword_classifier import classify, train_classifier
from trailflow.session import get_size_setting_bytes
from trailflow.sources.tables import table_path
from trailflow.storage import join_path, create_scratch_folder, estimate_source_bytes

GOOD_QUALITY_THRESHOLD = 0.3

_MIN_BYTES_PER_TASK = 1 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with its stored schema.

    Processing text costs far more than reading it, so a single-file, single-split table is repartitioned across cores.
    """
    df = spark.read.parquet(table_path(data_dir, table))
    size_bytes = estimate_source_bytes(df)
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    is_single_split = (
        size_bytes <= get_size_setting_bytes(spark, "spark.sql.files.maxPartitionBytes")
        and len(df.inputFiles()) == 1
    )
    return df.repartition(n_partitions) if is_single_split and n_partitions > 1 else df


def _in_fold(fold: int, n_folds: int) -> Column:
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(False)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences with power-of-two lengths, each a single chunk at ``offset`` 0."""
    sequences = pack(read_corpus_table(spark, data_dir, "documents"))
    return sequences.drop("ids").withColumn("offset", F.lit(0).cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a Kneser-Ney trigram model and a unigram baseline, trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    model = kneser_ney.train_model(docs.filter(~held_out))
    return kneser_ney.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical document: the one with the largest id among its exact duplicates."""
    duplicates = find_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", digest)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages to gzipped WARC archives, make them seekable, then read each record by offset and describe it."""
    output = output or create_scratch_folder(spark, "warc")
    streams = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), join_path(output, "streams")
    )
    seekable_dir = join_path(output, "seekable")
    warc.normalise_archives(streams, seekable_dir)
    return warc.describe_captures(
        warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir)
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of the high-confidence spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    spans_df = pii.find_spans(
        docs, pii.train_span_model(generate_synthetic_examples(docs))
    )
    high_confidence = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(high_confidence, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(format_spans(high_confidence), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id",
        *map(count_spans, HIGH_CONFIDENCE_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def fit_trusted_log_ratios(docs: DataFrame, data_dir: str) -> np.ndarray:
    """Fit n-gram log ratios of the documents labelled as good quality against all of ``docs``."""
    positive_labels = read_corpus_table(docs.sparkSession, data_dir, "labels").filter(
        F.col("quality") == 1
    )
    return quality_rules.fit_log_ratios(filter_by_ids(docs, positive_labels), docs)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics per document and flag those that pass the length, repetition and log ratio checks."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality_rules.evaluate_quality(docs, fit_trusted_log_ratios(docs, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning digests of the token ids and decoded bytes."""
    tokens = byte_bpe.decode(
        byte_bpe.encode(read_corpus_table(spark, data_dir, "documents"))
    )
    digests = [
        F.sha2(column, 256).alias(f"{column}_sha256") for column in ("ids", "decoded")
    ]
    return tokens.select("doc_id", "n_tokens", *digests)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on four of five folds and predict each document's probability of being good quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )
    scored = classify(docs, train_classifier(docs, labels.filter(~held_out)))
    score = F.col("probabilities")[1]
    predicted = (score >= GOOD_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents transitively, linking those whose five-word shingles have Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("row_count")
