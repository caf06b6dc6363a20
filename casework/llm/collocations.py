"""Mine the phrases of two to four words that hold together in each language.

1. Every word opens a window: itself and the up to three words after it in the
   same piece of text. Counting the distinct windows is enough for phrases of every
   length, since a phrase occurs wherever a window starts with it: ROLLUP over the
   window's columns adds up the counts of ever shorter beginnings.
2. Most windows occur once, and sending them all to the aggregation would cost
   several times the input. So pairs of neighbours are counted first, by hash
   alone, and then the triples and the words of common pairs. No phrase around a pair or triple below the threshold can
   reach it, so a window ends at the first of them, and none starts at a word without a common pair, which is part of no phrase.
   A hash that several pairs share only lets a window grow longer; results stay exact.
3. A candidate is scored by its weakest cut into two parts, and goes if a longer
   candidate accounts for most of its occurrences.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.common import Sieve, chunks_by_bytes, give_back_memory, mixed, salted_left_join, saved, word_hash

UNKNOWN = "und"
#: Words in the longest phrase.
ORDER = 4
#: Characters that end a piece; all become one mark, which no word can hold.
BREAK = b"."
_BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
#: Bytes of text handled at once inside a task.
CHUNK_BYTES = 3_000_000
#: Bits of a hash that words and pairs are counted by. Fewer bits make less to send, and more of them share a count;
#: the sieve that these counts go into tells fewer bits apart anyway.
COUNTED_BITS = np.uint64((1 << 32) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)

WINDOW = [f"w{k}" for k in range(1, ORDER + 1)]
#: Words left in a phrase at each level of the ROLLUP, by grouping id.
_LENGTHS = {(1 << (ORDER - k)) - 1: k for k in range(ORDER + 1)}


def with_breaks(text: bytes) -> bytes:
    """A text with A-Z in lower case and BREAK, as a word of its own, at its start and after every piece."""
    return b". " + text.lower().translate(_BREAKS).replace(BREAK, b" . ") + b" ."


class _Chunk:
    """Numbered words of some texts, with the language of each and the hashes to count them by."""

    def __init__(self, batch: pa.RecordBatch):
        texts = defaultdict(list)
        for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            texts[language].append(text or b"")
        self.languages = list(texts)
        joined = pa.array([with_breaks(b"\n".join(own)) for own in texts.values()], pa.binary())
        split = pc.ascii_split_whitespace(joined.view(pa.string()))
        words = split.flatten().dictionary_encode()
        #: BREAK comes first, so its number is 0.
        self.vocabulary = words.dictionary.view(pa.binary())
        self.words = words.indices.to_numpy()
        self.language = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(split.offsets.to_numpy()))
        hashes = np.array([word_hash(w) for w in self.vocabulary.to_numpy(zero_copy_only=False)], np.uint64)[self.words]
        salts = np.array([word_hash(name.encode()) for name in self.languages], np.uint64)[self.language]
        self.is_word = self.words > 0
        self.inside = self.is_word[:-1] & self.is_word[1:]
        #: Hashes of single words and of each word with the next one, both within their language.
        self.singles = mixed(hashes + salts)
        self.pairs = mixed(hashes[:-1] * _STEP + hashes[1:] + salts[:-1])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Chunk]:
    for batch in batches:
        yield from map(_Chunk, chunks_by_bytes(batch, "text", CHUNK_BYTES))
        give_back_memory()


def _counted(hashes: np.ndarray) -> pa.RecordBatch:
    distinct, n = np.unique(hashes & COUNTED_BITS, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], ["hash", "n"])


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        yield _counted(chunk.pairs[chunk.inside])


def _triples(chunk: _Chunk, common: Sieve) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which words are joined with the next one in a common pair, which with the next two, and the hashes of these triples."""
    joined = chunk.inside & common.passes(chunk.pairs)
    return joined, joined[:-1] & joined[1:], mixed(chunk.pairs[:-1] * _STEP + chunk.pairs[1:])


def _count_triples(batches: Iterator[pa.RecordBatch], common: Sieve) -> Iterator[pa.RecordBatch]:
    """Counts of triples made of common pairs, and of single words in common pairs."""
    for chunk in _chunks(batches):
        joined, inside, triples = _triples(chunk, common)
        yield _counted(triples[inside])
        yield _counted(chunk.singles[np.append(joined, False) | np.append(False, joined)])


def _count_windows(batches: Iterator[pa.RecordBatch], common: Sieve, longer: Sieve) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        joined, inside, triples = _triples(chunk, common)
        size, end = len(chunk.words), np.zeros(ORDER + 1, bool)
        joined, tripled = np.append(joined, end), np.append(inside & longer.passes(triples), end)
        padded = np.append(chunk.words, end.astype(np.int32))
        # Column k holds the word k places on, or 0 once the window has ended.
        # A word without a common pair opens an empty window, which still counts among the words of its language.
        goes_on = longer.passes(chunk.singles)
        columns = [np.where(goes_on, chunk.words, 0)]
        for k in range(1, ORDER):
            goes_on = goes_on & (joined[:size] if k == 1 else tripled[k - 2 : k - 2 + size])
            columns.append(np.where(goes_on, padded[k : k + size], 0))
        keys = ["lang", *WINDOW]
        numbers = pa.table([c[chunk.is_word] for c in (chunk.language, *columns)], keys)
        counted = numbers.group_by(keys, use_threads=False).aggregate([([], "count_all")])
        # Windows that begin alike compress well side by side.
        counted = counted.sort_by([(key, "ascending") for key in keys])
        language, *columns, n = (c.combine_chunks() for c in counted.select([*keys, "count_all"]).columns)
        picked = [chunk.vocabulary.take(pc.if_else(pc.equal(c, 0), None, c)) for c in columns]
        languages = pa.array(chunk.languages, pa.string()).take(language)
        yield pa.RecordBatch.from_arrays([languages, *picked, n], [*keys, "n"])


def phrase_counts(spark: SparkSession, documents: DataFrame, min_count: int) -> DataFrame:
    """``lang, phrase, length, n`` of every word and phrase of up to ORDER words that occurs ``min_count`` times.

    The row of length 0 counts all words of a language. Rare phrases are left out, and words that are in no phrase left.
    """
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary"))

    def sieve(count) -> Sieve:
        hashes = texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
        return Sieve(hashes.where(F.col("n") >= min_count), "hash", bits=1 << 25)

    common = sieve(_count_pairs)
    longer = sieve(lambda batches: _count_triples(batches, common))
    windows = texts.mapInArrow(
        lambda batches: _count_windows(batches, common, longer), f"lang string, {', '.join(f'{w} binary' for w in WINDOW)}, n long"
    )
    level = F.create_map(*[F.lit(v) for pair in _LENGTHS.items() for v in pair])
    # Equal windows are added up first: ROLLUP copies every row once for each of its levels.
    distinct = windows.groupBy("lang", *WINDOW).agg(F.sum("n").alias("n"))
    summed = distinct.rollup("lang", *WINDOW).agg(F.sum("n").alias("n"), F.grouping_id().cast("int").alias("level"))
    counted = summed.withColumn("length", F.try_element_at(level, "level"))
    # A window that ended before the level's last column is counted at a shorter one.
    last = F.coalesce(F.try_element_at(F.array(*WINDOW), F.greatest("length", F.lit(1))).isNotNull(), F.lit(False))
    return saved(
        spark,
        counted.where((F.col("length") == 0) | (last & (F.col("n") >= min_count))).select(
            "lang", F.concat_ws(" ", *[F.col(w).cast("string") for w in WINDOW]).alias("phrase"), "length", "n"
        ),
        "phrase-counts",
    )


def _exact(column: str | Column) -> Column:
    return F.col(column).cast("decimal(20,0)") if isinstance(column, str) else column.cast("decimal(20,0)")


def _runs(words: Column, lengths: Column) -> Column:
    """All runs of the given lengths inside an array of words, as phrases."""
    return F.flatten(F.transform(lengths, lambda n: F.transform(
        F.sequence(F.lit(1), F.size(words) - n + 1), lambda start: F.array_join(F.slice(words, start, n), " "))))


def mine_collocations(spark: SparkSession, documents: DataFrame, min_count: int = 30, top: int = 2000, covered_percent: int = 80) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are runs of anything but blanks and tabs, A-Z in lower case; ``. , ; : ! ?`` and line breaks end a piece, and phrases
    stay inside one. ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language.
    ``score`` is ``2000000 a / (l + r)`` rounded down, so a phrase whose parts occur nowhere else has 1000000. A phrase goes
    if a longer one that holds it has ``covered_percent`` of its count. Ties: larger ``a``, then smaller phrase.
    A null language counts as ``und``; null and empty texts hold no phrase. No documents give no rows.
    """
    counts = phrase_counts(spark, documents, min_count)
    candidates = counts.where("length > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    # Both parts of every cut get their count in one join; the commonest words are parts of many candidates, so it is salted.
    cut = lambda k: F.array(
        F.struct(k.alias("k"), F.array_join(F.slice("words", F.lit(1), k), " ").alias("part"), F.lit(True).alias("first")),
        F.struct(k.alias("k"), F.array_join(F.slice("words", k + 1, F.size("words")), " ").alias("part"), F.lit(False).alias("first")),
    )
    cuts = candidates.select("lang", "phrase", "a", F.inline(F.flatten(F.transform(F.sequence(F.lit(1), F.size("words") - 1), cut))))
    known = counts.where("length > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n"))
    sides = salted_left_join(cuts, known, ["lang", "part"], "phrase", salts=4).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("first"), F.col("part_n"))).alias("l"), F.max(F.when(~F.col("first"), F.col("part_n"))).alias("r")
    )
    score = F.expr("(CAST(2000000 AS DECIMAL(7,0)) * CAST(a AS DECIMAL(20,0))) div (CAST(l AS DECIMAL(20,0)) + CAST(r AS DECIMAL(20,0)))")
    weakest = sides.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = candidates.where(F.size("words") > 2).select(
        "lang", F.explode(_runs(F.col("words"), F.sequence(F.lit(2), F.size("words") - 1))).alias("phrase"), "a"
    )
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    covered = 100 * _exact("longer") >= covered_percent * _exact("a")
    left = weakest.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    totals = counts.where("length = 0").select("lang", "n")
    return left.withColumn("rank", place.cast("long")).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
