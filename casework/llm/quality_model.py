"""A text quality classifier on learned subword vectors.

Every word stands for the mean of the vectors of itself and of its character
n-grams, all hashed into one table; a document for the mean over its words; a
softmax over two classes follows. The vectors are learned with it, by
stochastic gradient descent. As everything up to the softmax is linear, each
distinct word adds one fixed number to a document's score.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.common import WordValues, fold, map_chunks, mixed, split_words, sums, window_hashes

BUCKETS, DIMENSIONS = 1 << 17, 8
SIZES = (2, 3, 4)
#: Stands for a word that repeats the word before it.
REPEAT = b"\x00repeat"


def features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of every word and of its character n-grams with its ends marked, and the word that each belongs to."""
    texts = [f"<{w.decode('utf-8', 'replace')}>" for w in words]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    owner = np.repeat(np.arange(len(texts)), lengths)
    starts = np.cumsum(lengths) - lengths
    place = (np.arange(len(codes)) - starts[owner]).astype(np.uint64)
    owners, hashes = [np.arange(len(texts))], [np.add.reduceat(mixed(codes + (place << np.uint64(32))), starts) if len(texts) else codes]
    for size in SIZES:
        grams = window_hashes(codes, size)
        inside = owner[: len(grams)] == owner[size - 1 :][: len(grams)]
        owners.append(owner[: len(grams)][inside])
        hashes.append(grams[inside] + np.uint64(size))
    return (mixed(np.concatenate(hashes)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


class QualityModel:
    """``vectors`` of all buckets, and ``output`` weights of class 1 against class 0 with a bias at the end."""

    def __init__(self, vectors: np.ndarray, output: np.ndarray):
        self._scores, self.bias = vectors @ output[:-1], output[-1]

    def describe(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the score of a document of one word."""
        buckets, owners = features(words)
        totals = np.bincount(owners, self._scores[buckets], len(words)) / np.maximum(1, np.bincount(owners, minlength=len(words)))
        return totals.reshape(-1, 1)


def _document_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a whole text, and their weights in the mean over its words."""
    words = text.split()
    repeated = sum(map(eq, words, words[1:]))
    counts = Counter(words) | ({REPEAT: repeated} if repeated else {})
    buckets, owners = features(list(counts))
    weights = np.fromiter(counts.values(), float, len(counts)) / max(1, len(words)) / np.maximum(1, np.bincount(owners, minlength=len(counts)))
    distinct, place = np.unique(buckets, return_inverse=True)
    return distinct, np.bincount(place, weights[owners], len(distinct))


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 5, rate: float = 0.5, seed: int = 7) -> QualityModel:
    """Learn vectors and output weights from whole texts with labels 0 and 1; classes weigh alike."""
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1.0, 1.0, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    output = np.append(random.uniform(-1.0, 1.0, DIMENSIONS), 0.0)
    documents = [_document_features(text) for text in texts]
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    importance = np.clip(0.5 / np.maximum(share, 1e-9), 0.2, 5.0)
    order = np.concatenate([random.permutation(len(texts)) for _ in range(rounds)])
    for step, k in enumerate(order):
        at, weights = documents[k]
        mean = weights @ vectors[at]
        error = labels[k] - 1.0 / (1.0 + np.exp(-np.clip(mean @ output[:-1] + output[-1], -30, 30)))
        pace = rate * (1.0 - step / len(order)) * importance[labels[k]] * error
        vectors[at] += (pace * len(at) ** 0.5 * weights)[:, None] * output[:-1]
        output += pace * np.append(mean, 1.0)
    return QualityModel(vectors, output)


def fit(documents: DataFrame, labels: DataFrame, sample_documents: int = 2000, usable: Column | None = None) -> QualityModel:
    """A model from at most ``sample_documents`` labelled documents, drawn by a hash of the id.

    ``usable`` limits the rows to learn from. Rows with a null id, text or label are not used; without any, all scores are 0.5.
    """
    marked = labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    marked = (marked if usable is None else marked.where(usable)).dropDuplicates(["doc_id"])
    drawn = marked.orderBy(F.xxhash64("doc_id", F.lit("quality")), "doc_id").limit(sample_documents)
    rows = documents.where("text IS NOT NULL").join(F.broadcast(drawn), "doc_id").select("doc_id", F.col("text").cast("binary"), "label").toPandas().sort_values("doc_id")
    if rows.empty:
        return QualityModel(np.zeros((BUCKETS, DIMENSIONS)), np.zeros(DIMENSIONS + 1))
    return train([bytes(t) for t in rows["text"]], rows["label"].to_numpy(np.int64))


def score_quality(spark: SparkSession, documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score, predicted``: how likely a document is of label 1, and 1 from a score of 0.5.

    Null and empty texts have no words and get the model's bias alone. Repeated rows are scored alike; no documents give no rows.
    """
    shared = spark.sparkContext.broadcast(model)

    def make():
        values = WordValues(shared.value.describe)
        repeated = float(shared.value.describe([REPEAT])[0, 0])

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, bounds = split_words(batch.column("text").to_pylist())
            same = np.fromiter(map(eq, words[1:], words[:-1]), bool, max(0, len(words) - 1))
            same = np.concatenate([[False], same])[: len(words)]
            same[bounds[:-1][bounds[:-1] < len(words)]] = False
            totals = sums(values(words)[:, 0] + repeated * same, bounds) / np.maximum(1, np.diff(bounds))
            score = 1.0 / (1.0 + np.exp(-np.clip(totals + shared.value.bias, -30, 30)))
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

        return work

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_chunks(rows, make, "doc_id long, score double, predicted int")


def training_rows() -> Column:
    """All rows but one third, held out by the checksum of the id."""
    return fold("doc_id", 3) != 1
