"""Group spelling variants: words that differ by one letter from a much more common one.

Two words are one edit apart if their common beginning and common ending
together reach the longer word's length minus one. Comparing all words with all others would
grow with the square of the vocabulary, but one edit leaves either the first or the last half
of a word untouched. So words are compared only with those that share a half. Each such
group is cut into tiles of bounded size, and pairs of tiles are compared as dense
matrices of letters, padded to one width.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.common import saved

#: Letters: A-Z, a-z and the code points from À to ÿ. All are one byte in Latin-1; A-Z become lower case, all else blank.
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256)
)
#: One run in DAMAGE, by a checksum of document and run, loses a letter, so that variants are known to occur.
DAMAGE = 199
#: Letters of one tile, pairs listed at once and letters compared at once.
TILE_LETTERS, BLOCK_PAIRS, BLOCK_LETTERS = 1 << 15, 1 << 19, 1 << 21


def letter_runs(text: str | None) -> list[bytes]:
    """All runs of letters in Latin-1, A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def _count_words(batches: Iterator[pa.RecordBatch], min_letters: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total: Counter[bytes] = Counter()
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
            for word, n in Counter(letter_runs(text)).items():
                h = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
                if not h % DAMAGE:
                    at = h % len(word)
                    word = word[:at] + word[at + 1 :]
                if len(word) >= min_letters:
                    total[word] += n
        words = pa.array([w.decode("latin-1") for w in total], pa.string())
        yield pa.RecordBatch.from_arrays([words, pa.array(list(total.values()), pa.int64())], ["word", "n"])


def count_words(documents: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word, n`` of all words with ``min_letters`` letters and ``min_count`` occurrences."""
    rows = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    counted = rows.mapInArrow(lambda batches: _count_words(batches, min_letters), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _matrix(words: list[bytes], width: int, right: bool) -> np.ndarray:
    """One row of letters for each word, padded with zeros to ``width`` at its end, or at its start for ``right``."""
    pad = bytes.rjust if right else bytes.ljust
    return np.frombuffer(b"".join(pad(w, width, b"\0") for w in words), np.uint8).reshape(len(words), width)


def one_edit_apart(left: list[bytes], right: list[bytes], a: np.ndarray, b: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs (left[a], right[b]) differ by one edit, and how many letters their beginnings share. Paired words differ."""
    found, shared = np.zeros(len(a), bool), np.zeros(len(a), np.int64)
    heads = _matrix(left, width, False), _matrix(right, width, False)
    tails = _matrix(left, width, True), _matrix(right, width, True)
    longer = np.maximum(np.array([len(w) for w in left])[a], np.array([len(w) for w in right])[b])
    step = max(1, BLOCK_LETTERS // width)
    for start in range(0, len(a), step):
        at = slice(start, start + step)
        head = (heads[0][a[at]] != heads[1][b[at]]).argmax(axis=1)
        tail = (tails[0][a[at]] != tails[1][b[at]])[:, ::-1].argmax(axis=1)
        found[at], shared[at] = head + tail >= longer[at] - 1, head
    return found, shared


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links in both directions within tiles (``others`` null) or between the words of a tile and ``others``."""
    for batch in batches:
        by_length: dict[int, list[dict]] = {}
        for row in batch.to_pylist():
            by_length.setdefault(row["shorter"], []).append(row)
        out: list[list] = [[], [], []]
        for shorter, rows in by_length.items():
            left = [w["word"].encode("latin-1") for r in rows for w in r["words"]]
            left_n = [w["n"] for r in rows for w in r["words"]]
            right, right_n, first, last = [], [], [], []
            for r in rows:
                others, own = r["others"] or r["words"], not r["others"]
                first += [len(right) + (k + 1 if own else 0) for k in range(len(r["words"]))]
                last += [len(right) + len(others)] * len(r["words"])
                right += [w["word"].encode("latin-1") for w in others]
                right_n += [w["n"] for w in others]
            partners = np.array(last) - np.array(first)
            # Partners of each left word are a run of right words; whole left words are taken up to a bounded number of pairs.
            bounds = np.searchsorted(np.cumsum(partners), np.arange(0, partners.sum() + BLOCK_PAIRS, BLOCK_PAIRS), "left")
            for lo, hi in zip(bounds[:-1], [*bounds[1:-1], len(left)]):
                sizes = partners[lo:hi]
                a = np.repeat(np.arange(lo, hi), sizes)
                b = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(np.array(first[lo:hi], np.int64), sizes)
                lengths = np.array([len(w) for w in left])[a], np.array([len(w) for w in right])[b]
                due = np.minimum(*lengths) == shorter  # two longer words meet in the group of their own length
                a, b = a[due], b[due]
                if not len(a):
                    continue
                near, shared = one_edit_apart(left, right, a, b, shorter + 1)
                ending = np.array([r["side"] == "end" for r in rows for _ in r["words"]])[a]
                near &= ~ending | (shared < shorter // 2)  # a pair that shares both halves is taken once
                for x, y in zip(a[near].tolist(), b[near].tolist()):
                    out[0] += [left[x].decode("latin-1"), right[y].decode("latin-1")]
                    out[1] += [right[y].decode("latin-1"), left[x].decode("latin-1")]
                    out[2] += [right_n[y], left_n[x]]
        yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.string()), pa.array(out[1], pa.string()), pa.array(out[2], pa.int64())], ["word", "near", "near_n"])


def near_words(spark: SparkSession, words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two words of ``words`` (``word, n``) that are one edit apart, in both directions."""
    length = F.length("word")
    # A pair is compared in the groups of its shorter word's length, so each word is in those of its own length and of one less.
    places = F.array(*[
        F.struct((length - k).alias("shorter"), F.lit(side).alias("side"), half("word", F.floor((length - k) / 2).cast("int")).alias("half"))
        for k in (0, 1) for side, half in (("start", F.left), ("end", F.right))
    ])
    key = ["shorter", "side", "half"]
    members = saved(spark, words.select("word", "n", F.inline(places)), "word-halves")
    groups = members.groupBy(*key).agg(F.count("*").alias("size"), F.min(length).alias("least")).where("size > 1 AND least = shorter")
    tiles = F.ceil(F.col("size") * (F.col("shorter") + 1) / TILE_LETTERS).cast("int")
    tiled = members.join(groups.select(*key, tiles.alias("tiles")), key).withColumn("tile", F.pmod(F.xxhash64("word"), "tiles").cast("int"))
    # Every tile meets itself and each other tile of its group once.
    met = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        *key, F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", F.struct("word", "n").alias("entry")
    )
    pairs = met.groupBy(*key, "i", "j").agg(
        F.collect_list(F.when(F.col("tile") == F.col("i"), F.col("entry"))).alias("words"),
        F.collect_list(F.when((F.col("tile") == F.col("j")) & (F.col("i") < F.col("j")), F.col("entry"))).alias("others"),
    )
    compared = pairs.where("size(words) > 0 AND (i = j OR size(others) > 0)").select("shorter", "side", "words", "others")
    return compared.mapInArrow(_compare_tiles, "word string, near string, near_n long")


def _roots(spark: SparkSession, forms: DataFrame) -> DataFrame:
    """``word, root``: the last form that each word of ``forms`` (``word, form``) leads to. Every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        roots = saved(spark, roots, "roots")
        further = roots.select(F.col("word").alias("_w"), F.col("root").alias("_r"))
        if roots.join(further, F.col("root") == F.col("_w"), "left_semi").isEmpty():
            return roots
        roots = roots.join(further, F.col("root") == F.col("_w"), "left").select("word", F.coalesce("_r", "root").alias("root"))


def group_variants(spark: SparkSession, documents: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word: ``word, form, root, n, n_near, form_n``.

    Words are runs of Latin letters, A-Z in lower case, with ``min_letters`` letters and ``min_count`` occurrences.
    ``form`` is the most common word one edit away (ties: the smallest) if it is ``ratio`` times as common, else null;
    ``root`` is where following the forms ends. Null and empty texts hold no words; a null id counts as an empty one;
    repeated rows count again. No documents give no rows.
    """
    words = saved(spark, count_words(documents, min_letters, min_count), "words")
    best = near_words(spark, words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near"))).alias("best")
    )
    chosen = F.col("near_n") >= ratio * F.col("n")
    found = saved(
        spark,
        words.join(best, "word", "left").withColumn("near_n", -F.col("best.minus")).select(
            "word", F.when(chosen, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(chosen, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(spark, found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
