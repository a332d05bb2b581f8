"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, PII redaction and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the corpus tables. Every stage
except the last preserves all columns of ``docs``, regardless of their names. Empty input produces empty output in
every stage.

The stages run sequentially on the same executors, which retain the buffers allocated for their largest Arrow batch.
To limit memory usage, stages set a small batch size unless the session already configures one, and :func:`run`
restores the original setting when it finishes. The batch size does not affect results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailflow.llm.exact_dedup import drop_exact_duplicates
from trailflow.llm.near_dedup import drop_near_duplicates
from trailflow.llm.packing import pack
from trailflow.llm.pii import redact, train_span_model
from trailflow.llm.pii_examples import generate_synthetic_examples
from trailflow.llm.quality_rules import filter_by_quality
from trailflow.llm.queries import read_corpus_table, fit_trusted_log_ratios
from trailflow.session import temporary_settings
from trailflow.storage import materialize

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _get_batch_size(spark: SparkSession) -> str:
    return spark.conf.get(_BATCH_SETTING, _BATCH_BYTES)


def _use_small_batches(spark: SparkSession) -> None:
    spark.conf.set(_BATCH_SETTING, _get_batch_size(spark))


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike those labelled as good. Rows are scored independently."""
    _use_small_batches(spark)
    return filter_by_quality(docs, fit_trusted_log_ratios(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Ignores ASCII case and treats null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus rows with a null id. Identical rows are kept once."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with entity type placeholders in every row and recompute ``n_chars``. Null text stays null."""
    _use_small_batches(spark)
    redacted_df = redact(docs, train_span_model(generate_synthetic_examples(docs)))
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into token id sequences with power-of-two lengths. Null text yields only the EOS token."""
    _use_small_batches(spark)
    return pack(docs).withColumn("offset", F.lit(0).cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with temporary_settings(spark, {_BATCH_SETTING: _get_batch_size(spark)}):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
