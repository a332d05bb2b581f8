"""PII detection and redaction: generate candidate spans, score them with boosted trees and apply thresholds.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers in standard formats are
high-confidence matches and are always redacted. The model handles ambiguous cases: national phone numbers, obfuscated
addresses, IPv6, mistyped or concatenated numbers, social security and bank account numbers, passwords and keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from trailflow.llm.boosting import BINS, Forest, fit_platt_scaling, sigmoid
from trailflow.llm.corpus import sanitize_text
from trailflow.llm.pii_candidates import (
    KINDS,
    TRIGGER,
    Span,
    generate_candidates,
    find_high_confidence_spans,
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "certain": pa.bool_(),
        }
    )
)
_CANDIDATE_SCHEMA = (
    "draw long, number long, kind string, label boolean, features array<long>"
)
_CANDIDATE_BATCH_SIZE = 4096
_WORD_CHARACTER = regex.compile(r"\w")


@dataclass(frozen=True)
class Settings:
    """Training settings. Up to ``max_candidates`` labelled spans are sampled, with a quarter held out for calibration.

    Each kind's threshold is the lowest value, at least 0.5, that achieves ``precision`` on its held-out spans.
    """

    max_candidates: int = 50_000
    trees: int = 60
    depth: int = 6
    learning_rate: float = 0.4
    precision: float = 0.98


@dataclass(frozen=True)
class SpanModel:
    """Span classifier made up of boosted trees, Platt scaling coefficients and a redaction threshold per PII kind."""

    forest: Forest
    calibration: Sequence[float]
    thresholds: Mapping[str, float]

    def probabilities(self, features: Sequence[Sequence[int]]) -> np.ndarray:
        """Return the calibrated probability that each candidate is PII."""
        slope, intercept = self.calibration
        return sigmoid(slope * self.forest.margins(_bin_features(features)) + intercept)

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> SpanModel:
        """Deserialize a model produced by :meth:`to_json`."""
        fields = json.loads(text)
        return cls(
            **fields
            | {
                "forest": Forest(
                    **{name: np.array(rows) for name, rows in fields["forest"].items()}
                )
            }
        )


def train_span_model(labelled: DataFrame, settings: Settings = Settings()) -> SpanModel:
    """Train on rows of ``text`` and ``spans`` (``start``, ``end``, ``kind``), which must list all PII in the text.

    A candidate is positive only if it exactly matches a labelled span. Null spans are ignored, and duplicate texts
    are not removed. If there are no candidates to train on, the model adds nothing to the high-confidence spans.
    """

    def label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for example in batch.to_pylist():
                true_spans = {
                    Span(span["start"], span["end"], span["kind"])
                    for span in example["spans"] or ()
                    if span
                }
                for index, (span, features) in enumerate(
                    generate_candidates(example["text"])
                ):
                    rows.append(
                        (
                            example["draw"],
                            index,
                            span.kind,
                            span in true_spans,
                            list(map(int, features)),
                        )
                    )
            if rows:
                yield pa.record_batch(
                    list(zip(*rows)), ["draw", "number", "kind", "label", "features"]
                )

    def fit_model(sample: pa.Table) -> pa.Table:
        return pa.table({"model": [_fit_span_model(sample, settings).to_json()]})

    examples = labelled.select(sanitize_text().alias("text"), "spans").withColumn(
        "draw", F.xxhash64("text")
    )
    sample = (
        examples.mapInArrow(label_candidates, _CANDIDATE_SCHEMA)
        .orderBy("draw", "number")
        .limit(settings.max_candidates)
    )
    model_rows = sample.groupBy().applyInArrow(fit_model, "model string").collect()
    if not model_rows:
        empty_forest = Forest(
            np.zeros((1, 0), int), np.zeros((1, 0), int), np.zeros((1, 1))
        )
        return SpanModel(empty_forest, (0.0, 0.0), dict.fromkeys(KINDS, 1.0))
    return SpanModel.from_json(model_rows[0].model)


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return ``doc_id`` and the detected PII ``spans`` (``start``, ``end``, ``kind``, ``certain``) for every row.

    Spans are sorted by start, then in ``KINDS`` order. High-confidence spans of different kinds may overlap.
    Overlapping candidates are resolved by highest probability, then longest span, then earliest start, except that
    a complete secret takes priority over partial matches. Null or empty texts have no spans, and long texts are
    scanned in full. Null and duplicate ids pass through, other columns are ignored, and empty input returns no rows.
    No shuffle is required.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_text = [[] for _ in range(len(texts))]
        for index, text in _texts_with_trigger(texts):
            spans_by_text[index] = _select_spans(text, model)
        return pa.array(spans_by_text, _SPANS_TYPE)

    spans_col = F.arrow_udf(detect_spans, from_arrow_type(_SPANS_TYPE))(sanitize_text())
    return docs.select(F.col("doc_id").cast("long"), spans_col.alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``, merging overlaps.

    All rows and other columns are preserved. A null text stays null.
    """

    def redact_texts(texts: pa.Array) -> pa.Array:
        redacted = [None] * len(texts)
        for index, text in _texts_with_trigger(texts):
            if spans := _select_spans(text, model):
                redacted[index] = _replace_spans(text, spans)
        return pa.array(redacted, pa.string())

    return docs.withColumn(
        "text", F.coalesce(F.arrow_udf(redact_texts, "string")(sanitize_text()), "text")
    )


def _bin_features(features: Sequence[Sequence[int]]) -> np.ndarray:
    return np.minimum(features, BINS - 1).astype(np.uint8)


def _fit_span_model(sample: pa.Table, settings: Settings) -> SpanModel:
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(sample.num_rows, -1)
    )
    labels, kinds = sample["label"].to_numpy(), sample["kind"].to_numpy()
    is_holdout = sample["draw"].to_numpy() % 4 == 0
    hyperparameters = {
        "trees": settings.trees,
        "depth": settings.depth,
        "learning_rate": settings.learning_rate,
    }
    forest = Forest.fit(
        _bin_features(features[~is_holdout]), labels[~is_holdout], **hyperparameters
    )

    features, labels, kinds = (
        features[is_holdout],
        labels[is_holdout],
        kinds[is_holdout],
    )
    calibration = fit_platt_scaling(forest.margins(_bin_features(features)), labels)
    probabilities = SpanModel(forest, calibration, {}).probabilities(features)
    thresholds = {
        kind: _select_threshold(
            probabilities[kinds == kind], labels[kinds == kind], settings.precision
        )
        for kind in KINDS
    }
    return SpanModel(forest, calibration, thresholds)


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in np.arange(50, 100) / 100:
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return 1.0


def _texts_with_trigger(texts: pa.Array) -> Iterator[tuple[int, str]]:
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, TRIGGER)
    ).to_pylist():
        yield index, texts[index].as_py()


def _select_spans(text: str, model: SpanModel) -> list[tuple[int, int, str, bool]]:
    """Return high-confidence spans plus accepted candidates that add coverage, resolving candidate overlaps by rank."""
    selected = [(*span, True) for span in find_high_confidence_spans(text)]
    high_confidence_mask = bytearray(len(text))
    candidate_mask = bytearray(len(text))
    for start, end, *_ in selected:
        high_confidence_mask[start:end] = b"\1" * (end - start)

    accepted = []
    candidates = (
        (span, features)
        for span, features in generate_candidates(text)
        if 0 in high_confidence_mask[span.start : span.end]
    )
    while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
        spans, features = zip(*batch)
        for span, probability in zip(spans, model.probabilities(features)):
            if probability >= model.thresholds[span.kind]:
                accepted.append((-probability, span.start - span.end, span))
    partial_secrets = set(
        _find_partial_secret_spans(text, [span for *_, span in accepted])
    )
    for *_, (start, end, kind) in sorted(
        accepted, key=lambda entry: (entry[-1] in partial_secrets, entry)
    ):
        if 1 not in candidate_mask[start:end]:
            candidate_mask[start:end] = b"\1" * (end - start)
            selected.append((start, end, kind, False))
    return sorted(selected, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def _find_partial_secret_spans(text: str, spans: Iterable[Span]) -> Iterator[Span]:
    """Yield spans nested in a secret span that would leave some of its word characters unredacted."""
    secret_start = secret_end = 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end <= secret_end:
            if _WORD_CHARACTER.search(
                text, secret_start, span.start
            ) or _WORD_CHARACTER.search(text, span.end, secret_end):
                yield span
        elif span.kind == "secret":
            secret_start, secret_end, _ = span


def _replace_spans(text: str, spans: Iterable[tuple[int, int, str, bool]]) -> str:
    parts, cursor = [], 0
    for start, end, kind, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
