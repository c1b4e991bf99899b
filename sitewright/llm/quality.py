"""Quality rules: counts that every text must meet, then a trained, calibrated classifier."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitewright.llm.linear import LinearModel, calibrated, fit, hashed_features
from sitewright.llm.tables import map_rows, read_table, text_bytes

SYMBOLS = b"#*$%&|<>"
LEAST_WORDS = 50
# Rejected when the calibrated probability of good quality is below this.
LEAST_PROBABILITY = 0.5
# Labelled rows of each class that the classifier is fitted on, at most.
SAMPLE_ROWS = 2_000


def labelled_sample(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """doc_id and label (0 to 1) of up to ``rows`` labelled documents of each class, drawn by a hash
    of the document id."""
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where(F.col("label").isNotNull())
    order = F.xxhash64("doc_id", F.lit("sample"))
    return (known.where("label >= 0.5").orderBy(order, "label").limit(rows)
            .union(known.where("label < 0.5").orderBy(order, "label").limit(rows)))


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS,
                      lower: bool = False) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and labels of a :func:`labelled_sample`; it is bounded, so it comes to the driver."""
    sample = labelled_sample(labels, label, rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("label", "text")

    def features(batch: pa.RecordBatch) -> dict[str, list]:
        texts = text_bytes(batch.column(1))
        return {"label": batch.column(0),
                "features": [hashed_features(t.lower() if lower else t).astype(np.int32) for t in texts]}

    table = map_rows(joined, features, "label double, features array<int>").toArrow()
    return [np.asarray(row) for row in _arrays(table["features"])], table["label"].to_numpy()


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [chunk.values.to_numpy(zero_copy_only=False)[a:b]
            for chunk in column.chunks
            for a, b in zip(chunk.offsets.to_pylist(), chunk.offsets.to_pylist()[1:])]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> LinearModel:
    """Classifier fitted on three quarters of the labelled sample, calibrated on the rest."""
    rows, marks = labelled_features(docs, labels, label)
    rest = np.arange(len(rows)) % 4 == 0
    model = fit([r for r, out in zip(rows, rest) if not out], marks[~rest])
    share = labels.agg(F.avg(F.col(label).cast("double"))).first()[0] or 0.5
    return calibrated(model, [r for r, out in zip(rows, rest) if out], marks[rest], share)


def rule_counts(text: bytes) -> tuple[list[bytes], int, int, int, int]:
    """The text's words, and: characters in words, symbols, repeated lines, words in repeated
    three-word windows."""
    words = text.split()
    joined = b"".join(words)
    characters = len(joined) if joined.isascii() else len(joined.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    covered = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
    return words, characters, symbols, len(lines) - len(set(lines)), covered


def judge_texts(docs: DataFrame, model: LinearModel, least_words: int = LEAST_WORDS,
                least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """Judge every whole text by rules, then by ``model``.

    A text fails the rules with fewer than ``least_words`` words or with more than half of its
    words in three-word windows that occur again in it.  Texts that pass are kept when their
    probability of good quality is ``least_probability`` or more.  A null text has no words and
    fails.  Repeated rows are judged alike; other columns of ``docs`` are ignored.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept and probability.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batch: pa.RecordBatch) -> dict[str, list]:
        out = []
        for text in text_bytes(batch.column(1)):
            words, characters, symbols, lines, repeated = rule_counts(text)
            failed = len(words) < least_words or 100 * repeated > 50 * len(words)
            probability = shared.value.probability(hashed_features(text, words))
            out.append((len(words), characters, symbols, lines, repeated, failed,
                        not failed and probability >= least_probability, probability))
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "kept", "probability")
        return {"doc_id": batch.column(0)} | dict(zip(names, zip(*out) if out else [[]] * len(names)))

    return map_rows(docs.select("doc_id", "text"), rows,
                    f"doc_id {dict(docs.dtypes)['doc_id']}, n_words bigint, word_chars bigint, n_symbols bigint, "
                    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean, probability double")


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document judged by the quality rules and the classifier trained on the labels."""
    docs = read_table(spark, root, "documents")
    return judge_texts(docs, train(docs, read_table(spark, root, "labels")))
