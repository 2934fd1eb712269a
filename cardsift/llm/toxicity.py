"""Toxicity scoring with a convolutional classifier and per-language decision thresholds.

Languages differ in the amount of labelled data and in how often their insults also have harmless meanings, so no single
threshold suits them all. The language is detected from the text, so a score depends on the text alone.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsift.llm.arrays import use_small_batches
from cardsift.llm.columns import deterministic_uniform, sanitized_text
from cardsift.llm.convolution import TextCNN, hash_words, train_network
from cardsift.llm.language import LanguageModel, train_language_model
from cardsift.operators.lookup import Measured, join_lookup
from cardsift.session import scratch, written

MAX_TRAINING_ROWS = 6000
MAX_TRAINING_BYTES = 24 << 20

_TEXT_BATCH_SIZE = 256
_BINS_PER_LOGIT = 8
_THRESHOLDS = np.linspace(-10, 10, 161)
# Shifting a threshold one logit from its default must prevent this many errors to offset the penalty.
_THRESHOLD_SHRINKAGE = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Classifies a text as toxic if its logit reaches its language's threshold, or the default if there is none."""

    network: TextCNN
    language_model: LanguageModel
    thresholds: Mapping[str, float] = field(default_factory=dict)
    default_threshold: float = 0.0


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> tuple[ToxicityModel, DataFrame]:
    """Train on ``labels`` (``doc_id``, ``toxic``); return the model and its :func:`score_toxicity` output for ``docs``.

    The network is fitted on a stratified sample of untruncated texts, limited to ``max_rows`` and ``max_bytes`` with
    half of each budget per class. The language model is trained on the sample's ``lang`` column. Thresholds are then
    calibrated on all labelled documents. Null labels and labels with no matching document are ignored, and an ID with
    conflicting labels is treated as toxic. With only one class, every text containing words is assigned that class;
    with no labels, no text is classified as toxic.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy(
        F.col("doc_id").cast("long").alias("doc_id")
    )
    doc_labels = Measured.of(
        doc_labels.agg(
            F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("label")
        )
    )
    with scratch(docs.sparkSession):
        sample = written(
            _sample_training_docs(docs, doc_labels, max_rows // 2, max_bytes // 2)
        )
        model = ToxicityModel(
            _fit_network(sample), train_language_model(sample, max_order=2)
        )

    logits = written(_predict_logits(docs, model))
    model = _calibrate_thresholds(
        model, join_lookup(logits, doc_labels, ["doc_id"], "inner")
    )
    return model, _logits_to_scores(logits, model)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and the detected ``language`` for each row of ``docs``.

    The decision threshold maps to a score of 0.5, at or above which ``predicted`` is 1. Null texts and texts without
    words score close to 0. No shuffle is required.
    """
    return _logits_to_scores(_predict_logits(docs, model), model)


def _sample_training_docs(
    docs: DataFrame, labels: Measured, rows_per_label: int, bytes_per_label: int
) -> DataFrame:
    """Sample labelled documents by hash, up to the per-label limits. Keys are selected without shuffling any text."""
    df = docs.select(
        F.col("doc_id").cast("long"), sanitized_text(), F.col("lang").cast("string")
    )
    df = df.toDF("doc_id", "text", "lang").withColumn(
        "draw", F.xxhash64("doc_id", "text")
    )
    sizes = df.select("doc_id", "draw", F.octet_length("text").alias("size"))
    sizes = sizes.filter(F.col("size").between(1, bytes_per_label))
    sizes = written(join_lookup(sizes, labels, ["doc_id"], "inner").distinct())

    selected = []
    random_value = deterministic_uniform("draw")
    for label, n_rows in sizes.groupBy("label").count().collect():
        # Downsample first so that each task does not return a full top-k list of its own.
        candidates_df = sizes.filter(
            (F.col("label") == label)
            & (random_value < (2 * rows_per_label + 100) / n_rows)
        )
        remaining_bytes = bytes_per_label
        for row in candidates_df.orderBy(random_value).take(rows_per_label):
            if row.size <= remaining_bytes:
                selected.append(
                    {"doc_id": row.doc_id, "draw": row.draw, "label": label}
                )
                remaining_bytes -= row.size
    keys = pa.Table.from_pylist(
        selected, pa.schema(dict.fromkeys(("doc_id", "draw", "label"), pa.int64()))
    )
    sampled_df = df.join(
        F.broadcast(docs.sparkSession.createDataFrame(keys)), ["doc_id", "draw"]
    )
    return sampled_df.groupBy("doc_id", "draw", "label", "text").agg(
        F.min("lang").alias("lang")
    )


def _fit_network(sample: DataFrame) -> TextCNN:
    examples = []
    for batch in (
        sample.select("draw", "label", "text").toArrow().to_batches(_TEXT_BATCH_SIZE)
    ):
        examples.extend(
            zip(
                batch["draw"].to_pylist(),
                batch["label"].to_pylist(),
                hash_words(batch["text"]),
            )
        )
    examples.sort(key=lambda example: example[0])
    return train_network(
        [words for _, _, words in examples], [label for _, label, _ in examples]
    )


def _predict_logits(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    use_small_batches(docs.sparkSession)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = [
                model.language_model.identify(text)[0]
                for text in batch["text"].to_pylist()
            ]
            logits = [model.network.logit(words) for words in hash_words(batch["text"])]
            columns = [
                batch["doc_id"],
                pa.array(languages, pa.string()),
                pa.array(logits, pa.float64()),
            ]
            yield pa.record_batch(columns, ["doc_id", "language", "logit"])

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text()).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        predict_batches, "doc_id long, language string, logit double"
    )


def _calibrate_thresholds(
    model: ToxicityModel, labelled_df: DataFrame
) -> ToxicityModel:
    """Choose thresholds that minimize errors, shrinking languages with few labels towards the global threshold."""
    binned_logit = (F.round(F.col("logit") * _BINS_PER_LOGIT) / _BINS_PER_LOGIT).alias(
        "logit"
    )
    bins = (
        labelled_df.groupBy("language", "label", binned_logit)
        .count()
        .orderBy("language", "label", "logit")
        .collect()
    )
    errors_by_language = {}
    for language, label, logit, count in bins:
        # A text near the threshold counts as a fractional error, which centres the threshold between the classes.
        margins = (logit - _THRESHOLDS) * (1 if label else -1)
        errors_by_language[language] = (
            errors_by_language.get(language, 0) + count * (1 - np.tanh(margins)) / 2
        )

    def select_threshold(errors: np.ndarray, default: float) -> float:
        return float(
            _THRESHOLDS[
                np.argmin(errors + _THRESHOLD_SHRINKAGE * (_THRESHOLDS - default) ** 2)
            ]
        )

    global_threshold = select_threshold(sum(errors_by_language.values()), 0.0)
    thresholds = {
        language: select_threshold(errors, global_threshold)
        for language, errors in errors_by_language.items()
    }
    return replace(model, thresholds=thresholds, default_threshold=global_threshold)


def _logits_to_scores(logits: DataFrame, model: ToxicityModel) -> DataFrame:
    thresholds = F.create_map(
        *map(F.lit, chain.from_iterable(model.thresholds.items()))
    ).cast("map<string, double>")
    threshold = F.coalesce(
        F.try_element_at(thresholds, "language"), F.lit(model.default_threshold)
    )
    score = 1 / (1 + F.exp(threshold - F.col("logit")))
    return logits.select(
        "doc_id",
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "language",
    )
