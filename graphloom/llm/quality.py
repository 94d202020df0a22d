"""Text quality by how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

import functools
import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.arrow_text import map_texts, text_slices
from graphloom.llm.samples import hash_sample

#: Texts are compressed in pieces of this many bytes, so that a dictionary
#: counts for the whole of a long text and not only for its beginning.
PIECE_BYTES = 1000
DICTIONARY_BYTES = 110_000
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two zstandard dictionaries and the calibration of their difference."""

    good: bytes
    bad: bytes
    means: tuple[float, ...]
    scales: tuple[float, ...]
    weights: tuple[float, ...]


def _pieces(raw: bytes) -> list[bytes]:
    return [raw[i : i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _features(texts: list[str], good: bytes, bad: bytes) -> np.ndarray:
    """Per text, the normalised difference of its two compressed sizes, the
    compression ratio (repetitive text compresses well with either dictionary),
    and their squares and product for the calibration."""
    as_good, as_bad = _compressor(good).compress, _compressor(bad).compress
    rows = []
    for text in texts:
        raw = text.encode()
        pieces = _pieces(raw)
        small_if_good, small_if_bad = (sum(len(c(p)) for p in pieces) for c in (as_good, as_bad))
        both = max(small_if_good + small_if_bad, 1)
        rows.append(((small_if_bad - small_if_good) / both, both / 2 / (len(raw) + 20)))
    gain, ratio = np.array(rows, dtype=float).reshape(-1, 2).T
    return np.stack([gain, ratio, gain * gain, ratio * ratio, gain * ratio], axis=1)


def _probability(features: np.ndarray, model: QualityModel) -> np.ndarray:
    z = (features - model.means) / model.scales
    # Beyond the values seen in training the squares must not turn the score around.
    z = np.clip(z, -6, 6) @ np.array(model.weights[:-1]) + model.weights[-1]
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _calibrated(features: np.ndarray, labels: np.ndarray, good: bytes, bad: bytes) -> QualityModel:
    """Logistic regression by damped Newton steps, with a small ridge penalty."""
    means, scales = features.mean(axis=0), features.std(axis=0) + 1e-9
    x = np.column_stack([np.clip((features - means) / scales, -6, 6), np.ones(len(features))])
    weights, penalty = np.zeros(x.shape[1]), 0.002 * len(x)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -(2 * labels - 1) * (x @ w)).sum() + penalty * (w @ w) / 2

    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty * np.eye(len(weights)), slope)
        while np.abs(step).max() > 1e-9 and loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-7:
            break
    return QualityModel(good, bad, *(tuple(map(float, v)) for v in (means, scales, weights)))


def _dictionary(texts: list[str], most_pieces: int) -> bytes:
    """A zstandard dictionary of the texts; of few texts, simply their content."""
    pieces = [p for text in texts for p in _pieces(text.encode())]
    if len(pieces) > most_pieces:
        pieces = random.Random(0).sample(pieces, most_pieces)  # the same ones in every run
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:  # raised for fewer texts than it can learn from
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    sample: int = 6000,
    dictionary_pieces: int = 50_000,
) -> QualityModel:
    """Learn from the documents that ``labels`` marks as good (1) or bad (0).

    Fits on at most ``sample`` documents of each label, chosen by the hash of
    their ids; other labels are ignored and a NULL text counts as empty.  Of
    rows that share an id one text is used, the first in order.  Only ids are
    joined and ranked to choose them, and only the chosen texts leave their
    partitions.  Half of them make the two dictionaries and the others, which
    the dictionaries have not seen, calibrate the score.  A dictionary learns
    from whole texts; if they have more than ``dictionary_pieces`` pieces of
    1,000 bytes, it learns from that many, drawn evenly from all of them, which
    bounds the memory for training.  Raises ValueError unless both labels occur
    at least twice; only a table without documents, where there is nothing to
    score either, needs no labels.
    """
    present = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).join(
        docs.select(F.col(id_col).alias("id")), "id", "left_semi"
    )
    texts = {}
    for label in (0, 1):
        chosen = hash_sample(present.where(F.col("label") == label), "id", sample)
        texts_of = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        rows = texts_of.join(F.broadcast(chosen), "id", "left_semi").groupBy("id").agg(F.min("text").alias("text"))
        texts[label] = [r["text"] or "" for r in sorted(rows.collect(), key=lambda r: r["id"])]
    if docs.isEmpty():
        return QualityModel(b"", b"", (0.0,), (1.0,), (0.0, 0.0))
    if min(map(len, texts.values())) < 2:
        raise ValueError("both good and bad labelled texts are needed")
    good, bad = (_dictionary(texts[label][::2], dictionary_pieces) for label in (1, 0))
    unseen = [(text, label) for label in (0, 1) for text in texts[label][1::2]]
    features = _features([text for text, _ in unseen], good, bad)
    return _calibrated(features, np.array([label for _, label in unseen], dtype=float), good, bad)


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score)`` for every row: how likely its whole text is good, 0 to 1.

    Nothing but the text enters the score.  NULL and empty texts get the score
    of an empty text.
    """

    def start():
        return lambda texts: [_probability(_features(texts, model.good, model.bad), model)]

    return map_texts(docs, id_col, text_col, "score double", start)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, columns unchanged, whose text scores ``threshold`` or more.

    A NULL text scores like an empty one.
    """
    def run(batches):
        for part in text_slices(batches, text_col):
            texts = [text or "" for text in part.column(text_col).to_pylist()]
            yield part.filter(pa.array(_probability(_features(texts, model.good, model.bad), model) >= threshold))

    return docs.mapInArrow(run, docs.schema)
