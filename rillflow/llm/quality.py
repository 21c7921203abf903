"""Quality scores from how well texts compress with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.text import materialize, whole_text
from rillflow.session import ship_package


def blocks_of(text: str, size: int) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + size] for i in range(0, len(data), size)]


@dataclass
class CompressionClassifier:
    """Two zstandard dictionaries and the weights that turn compressed sizes into a probability."""

    good: bytes
    bad: bytes
    block: int
    level: int
    weights: np.ndarray | None = None

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def features(self, text: str) -> list[float]:
        """Compressed-size differences of the whole text, and how far it compresses at all.

        The text is compressed in blocks, each with the dictionary alone before it,
        so that a long text's own repetitions don't hide what the dictionaries say.
        """
        import zstandard

        if self._compressors is None:
            self._compressors = [zstandard.ZstdCompressor(
                level=self.level, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                write_checksum=False, write_dict_id=False) for d in (self.good, self.bad)]
        with_good, with_bad = self._compressors
        blocks = blocks_of(text, self.block)
        good = [len(with_good.compress(b)) for b in blocks]
        bad = [len(with_bad.compress(b)) for b in blocks]
        size = sum(map(len, blocks))
        difference, total = sum(bad) - sum(good), sum(bad) + sum(good)
        worst = min(((b - g) / (b + g) for g, b in zip(good, bad, strict=True)), default=0.0)
        ratio = total / (2 * size) if size else 0.5
        return [1.0, difference / max(1, total), float(np.arcsinh(difference / 8)), worst, ratio, ratio * ratio,
                1 / (1 + size / 50)]

    def score(self, texts: Iterator[str]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, len(self.weights))
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))


def logistic_weights(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; features are scaled for the ridge penalty."""
    scale = np.maximum(np.abs(x).max(axis=0), 1e-9)
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (importance * (p - y)) + ridge * w
        hessian = (x * (importance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return w / scale


def fit_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 3000, sample_blocks: int = 8000,
                block: int = 512, dictionary: int = 32768, level: int = 3, seed: int = 3) -> CompressionClassifier:
    """Learn from ``labels`` (doc_id, label 0 or 1) and the texts of those documents.

    Learning uses a bounded sample: at most ``sample_docs`` documents of each label,
    by a hash of their ids. Half of them give at most ``sample_blocks`` blocks of
    ``block`` bytes for that label's dictionary; the other half calibrate the
    score, weighted so that each label counts as often as it occurs among all
    labels. Missing labels are left out. A label without texts gives an empty
    dictionary; with no texts to calibrate on, every score is 0.5.
    """
    import zstandard

    ship_package(docs.sparkSession)
    known = labels.filter("doc_id is not null and label in (0, 1)").select(
        "doc_id", F.col("label").cast("int").alias("label"), F.xxhash64(F.lit(seed), "doc_id").alias("order"))
    shares = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = [known.filter(F.col("label") == k).orderBy("order", "doc_id").limit(sample_docs) for k in (0, 1)]
    texts = materialize(docs.select("doc_id", whole_text().alias("text")).join(
        F.broadcast(parts[0].union(parts[1])), "doc_id"), "labelled-texts")
    for_dictionary = F.pmod("order", F.lit(2)) == 0

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, b) for k, t in zip(batch["label"], batch["text"], strict=True) for b in blocks_of(t, block)]
            yield pd.DataFrame(rows, columns=["label", "block"])

    blocks = texts.filter(for_dictionary).select("label", "text").mapInPandas(cut, "label int, block binary")
    dictionaries = []
    for k in (1, 0):
        some = blocks.filter(F.col("label") == k).orderBy(F.xxhash64("block"), "block").limit(sample_blocks)
        samples = [bytes(r["block"]) for r in some.collect()]
        try:
            made = zstandard.train_dictionary(dictionary, samples, level=level).as_bytes()
        except zstandard.ZstdError:  # too little text to train on: the text itself serves
            made = b"".join(samples)[-dictionary:] or bytes(8)
        dictionaries.append(made)
    model = CompressionClassifier(*dictionaries, block=block, level=level)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "x": [model.features(t) for t in batch["text"]]})

    rows = sorted(texts.filter(~for_dictionary).select("doc_id", "label", "text").mapInPandas(
        measure, "doc_id long, label int, x array<double>").collect())
    if not rows:
        model.weights = np.zeros(len(model.features("")))
        return model
    y = np.array([r["label"] for r in rows], float)
    per_label = {k: shares.get(k, 0) / sum(shares.values()) / max(1, (y == k).sum()) * len(y) for k in (0, 1)}
    model.weights = logistic_weights(np.array([r["x"] for r in rows]).reshape(len(rows), -1), y,
                                     np.where(y == 1, per_label[1], per_label[0]))
    return model


def score_quality(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better text) to ``docs``, from the whole text alone.

    A null text counts as empty; an empty text gets the score of having no
    evidence. A column of ``docs`` named score is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return docs.withColumn("score", score(whole_text()))
