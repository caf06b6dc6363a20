"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs that suit English prose reject ordinary German or code. Here
every metric's cutoff comes from its own distribution within a language and
source, kept as a mergeable quantile sketch: a source with few documents
uses the merged sketch of its language, a rare language that of all documents.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.common import WordValues, map_chunks, salted_left_join, saved, split_words, sums, window_hashes, word_hash

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

#: Metric, and the least spread that its threshold assumes, so that a source of very even texts is not held to it.
METRICS = {
    "symbols_per_word": 0.05,
    "capital_share": 0.05,
    "mean_word_chars": 0.75,
    "repeat_share": 0.1,
    "duplicate_line_share": 0.15,
}

#: Width of a sketch's buckets.
STEP = 1.01

COUNTS = "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, n_capitals long, n_lines long, n_dup_lines long, n_repeat_words long"


def _describe(words: list[bytes]) -> np.ndarray:
    rows = [
        (word_hash(w) >> 1, len(w.decode("utf-8", "replace")), len(w) - len(w.translate(None, SYMBOLS)), len(w) - len(w.translate(None, CAPITALS)))
        for w in words
    ]
    return np.array(rows, np.int64).reshape(-1, 4)


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of eight words found twice or more in it."""
    windows = window_hashes(hashes.astype(np.uint64), WINDOW)
    out = np.zeros(len(bounds) - 1, np.int64)
    for k, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        own = windows[start : max(start, end - WINDOW + 1)]
        if len(own) < 2:
            continue
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        if not same.any():
            continue
        edges = np.zeros(end - start + 1, np.int64)
        repeated = np.zeros(len(own), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        at = np.flatnonzero(repeated)
        edges[at] += 1
        edges[at + WINDOW] -= 1
        out[k] = np.count_nonzero(np.cumsum(edges) > 0)
    return out


def _line_counts(text: bytes | None) -> tuple[int, int]:
    lines = [x for x in (text or b"").split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def count_words(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, one row per document; a null text has none."""

    def make():
        values = WordValues(_describe)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = batch.column("text").to_pylist()
            words, bounds = split_words(texts)
            found = values(words)
            totals = sums(found[:, 1:], bounds)
            lines = np.array([_line_counts(t) for t in texts], np.int64).reshape(-1, 2)
            columns = [np.diff(bounds), *totals.T, *lines.T, _repeated_words(found[:, 0], bounds)]
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), batch.column("source"), *[pa.array(c, pa.int64()) for c in columns]],
                [x.split()[0] for x in COUNTS.split(", ")],
            )

        return work

    columns = [F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.col("lang").cast("string"), F.col("source").cast("string")]
    return map_chunks(documents.select(*columns), make, COUNTS)


def _metrics(counts: DataFrame) -> DataFrame:
    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return counts.withColumns({
        "symbols_per_word": share("n_symbols", "n_words"),
        "capital_share": share("n_capitals", "word_chars"),
        "mean_word_chars": share("word_chars", "n_words"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "duplicate_line_share": share("n_dup_lines", "n_lines"),
    })


def _bucket(metric: str) -> Column:
    """The sketch's bucket of a value: its logarithm in steps of 1 %; null for 0."""
    return F.when(F.col(metric) > 0, F.ceil(F.log(metric) / math.log(STEP))).cast("int")


def _limits(sketches: DataFrame, keys: list[str], reach: float) -> DataFrame:
    """``keys, metric, n, most`` from the counts in ``sketches`` (``keys, metric, bucket, n``)."""
    merged = sketches.groupBy(*keys, "metric", "bucket").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys, "metric")
    ranked = merged.withColumn("all", F.sum("n").over(group)).withColumn("up_to", F.sum("n").over(group.orderBy(F.asc_nulls_first("bucket"))))
    value = F.coalesce(F.pow(F.lit(STEP), F.col("bucket")), F.lit(0.0))
    quartile = lambda q: F.min(F.when(F.col("up_to") >= q * F.col("all"), value))
    least = F.create_map(*[F.lit(x) for pair in METRICS.items() for x in pair])[F.col("metric")]
    found = ranked.groupBy(*keys, "metric").agg(F.max("all").alias("n"), quartile(0.25).alias("low"), quartile(0.75).alias("high"))
    return found.select(*keys, "metric", "n", (F.col("high") + reach * F.greatest(F.col("high") - F.col("low"), least)).alias("most"))


def thresholds(measured: DataFrame, reach: float = 4.0, least_documents: int = 50) -> DataFrame:
    """The highest accepted value of every metric per language and source.

    It lies ``reach`` times the distance between the quartiles above the upper
    one. Groups of fewer than ``least_documents`` take the sketch of their language,
    or of everything if that is small too. A sketch counts values in buckets that grow by 1 %, so sketches merge by
    adding up, and the result is the same however the rows are dealt.
    """
    buckets = F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), _bucket(m).alias("bucket")) for m in METRICS]))
    sketches = measured.select("lang", "source", buckets).groupBy("lang", "source", "metric", "bucket").agg(F.count("*").alias("n"))
    own = _limits(sketches, ["lang", "source"], reach)
    lang = _limits(sketches, ["lang"], reach).select(F.col("lang").alias("_lang"), F.col("metric").alias("_metric"), F.col("n").alias("_n"), F.col("most").alias("_most"))
    everything = _limits(sketches, [], reach).select("metric", F.col("most").alias("_all"))
    both = own.join(lang, F.col("lang").eqNullSafe(F.col("_lang")) & (F.col("metric") == F.col("_metric"))).join(everything, "metric")
    most = F.when(F.col("n") >= least_documents, F.col("most")).when(F.col("_n") >= least_documents, F.col("_most")).otherwise(F.col("_all"))
    return both.groupBy("lang", "source").agg(*[F.max(F.when(F.col("metric") == m, most)).alias(f"most_{m}") for m in METRICS])


def judge_quality(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of the words in repeated
    eight-word windows. ``kept`` is false for those and for documents in which a
    metric exceeds the threshold of their language and source; ``reason`` names it.
    Null or empty texts have no words and fail. A null language or source is a group
    of its own. Repeated rows are judged alike. No documents give no rows.
    """
    measured = saved(spark, _metrics(count_words(documents)), "quality-metrics")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    over = F.coalesce(*[F.when(F.col(m) > F.col(f"most_{m}"), F.lit(m)) for m in METRICS])
    return (
        salted_left_join(measured, thresholds(measured), ["lang", "source"], "doc_id")
        .withColumn("base_failed", failed)
        .withColumn("reason", F.when(F.col("base_failed"), "base").otherwise(over))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.col("reason").isNull().alias("kept"), "reason")
    )
