"""Helpers shared by the text operators: word splitting, per-word caches, stored tables and joins on hot keys.

Words are runs of bytes other than ASCII white space (blank, tab, line breaks,
vertical tab, form feed), which is what ``bytes.split`` gives on UTF-8 text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.session import run_folder

#: Documents handled at once inside a task; bounds the memory of its working arrays.
CHUNK_ROWS = 256


#: Folders that ``saved`` made within the current ``passing_tables`` block.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``saved`` writes within this block at its end, except those to keep."""
    made: list[str] = []
    token = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(token)
        context = spark.sparkContext
        for folder in made:
            path = context._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def saved(spark: SparkSession, df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` to a new folder under the shared work folder and return the stored rows.

    Later steps read the files, so a lost executor costs a re-read and never a recomputation.
    ``keep`` lets the table outlive a ``passing_tables`` block.
    """
    path = run_folder(spark, label)
    made = _passing.get()
    if made is not None and not keep:
        made.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def give_back_memory() -> None:
    """Return memory to the system that Python and Arrow have freed but keep for later use.

    Spark's Python processes live on from task to task. Without this, every kind of work adds its leftovers to theirs.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # other C libraries than glibc lack it
        trim(0)


def chunks_by_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for start in range(0, batch.num_rows, CHUNK_ROWS):
        yield batch.slice(start, CHUNK_ROWS)


def chunks_by_bytes(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``limit`` bytes in a binary column, or a single row."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def map_chunks(
    df: DataFrame, make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]], schema: str,
    chunks: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]] = chunks_by_rows,
) -> DataFrame:
    """Apply a function to small Arrow batches of ``df``; ``make`` builds it once in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            yield from map(work, chunks(batch))
            give_back_memory()
        del work
        give_back_memory()

    return df.mapInArrow(run, schema)


def split_words(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """All words of the texts in one list, and where each text's words start (one more entry at the end)."""
    split = [text.split() if text else [] for text in texts]
    return list(chain.from_iterable(split)), np.cumsum([0, *map(len, split)])


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``values`` between consecutive bounds; zero for an empty stretch."""
    total = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word)


class _Numbering(dict):
    """Numbers words in order of first use and remembers the new ones."""

    def __init__(self) -> None:
        super().__init__()
        self.fresh: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class WordValues:
    """Numbers computed once per distinct word and looked up for every use of it.

    ``describe`` turns a list of words into an array with one row for each.
    The cache starts anew beyond ``max_words`` or ``max_bytes``, so its memory
    is bounded whatever the texts hold; results do not depend on it.
    """

    def __init__(self, describe: Callable[[list[bytes]], np.ndarray], max_words: int = 400_000, max_bytes: int = 32_000_000):
        self._describe, self._max_words, self._max_bytes = describe, max_words, max_bytes
        self._clear()

    def _clear(self) -> None:
        self._numbers, self._values, self._size = _Numbering(), None, 0

    def __call__(self, words: list[bytes]) -> np.ndarray:
        if len(self._numbers) > self._max_words or self._size > self._max_bytes:
            self._clear()
        known = len(self._numbers)
        rows = np.fromiter(map(self._numbers.__getitem__, words), np.int64, len(words))
        fresh = self._numbers.fresh
        if fresh or self._values is None:
            new = self._describe(fresh)
            if self._values is None or len(self._values) < known + len(new):
                grown = np.zeros((2 * (known + len(new)) + 1024, *new.shape[1:]), new.dtype)
                if known:
                    grown[:known] = self._values[:known]
                self._values = grown
            self._values[known : known + len(new)] = new
            self._size += sum(map(len, fresh))
            fresh.clear()
        return self._values[rows]


_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of unsigned 64-bit numbers."""
    x = values * _STEP
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Order-sensitive hash of every ``width`` consecutive entries; empty if there are fewer."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = hashes[:n].copy()
    for k in range(1, width):
        out *= _STEP
        out += hashes[k : k + n]
    return mixed(out)


class Sieve:
    """A fixed-size bitmap of keys: lets every listed key pass, and few others.

    Its size depends on ``bits`` alone, so it can go to every task whatever the
    number of keys. An exact join after it removes what passes by chance.
    """

    PER_ROW = 32768  # bits that Spark's bitmap functions keep in one row

    def __init__(self, keys: DataFrame, column: str, bits: int = 1 << 23):
        slot = F.pmod(F.col(column), F.lit(bits)) + 1
        rows = (
            keys.where(F.col(column).isNotNull())
            .groupBy(F.bitmap_bucket_number(slot).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("map"))
            .collect()
        )
        data = np.zeros((bits // self.PER_ROW, self.PER_ROW // 8), np.uint8)
        for row in rows:
            data[row["part"] - 1] = np.frombuffer(row["map"], np.uint8)
        self._data, self._bits = data.reshape(-1), bits

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """For signed or unsigned 64-bit keys (a power-of-two size makes both give the same slot)."""
        slot = keys.astype(np.uint64) & np.uint64(self._bits - 1)
        return (self._data[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def without_keys(documents: DataFrame, key: Column, dropped: DataFrame) -> DataFrame:
    """The rows of ``documents`` whose ``key`` (a 64-bit number, never null) is not in the column ``key`` of ``dropped``.

    A sieve looks at the keys alone. Rows that it rejects stay where they are; only the others, with their
    texts, are sent to an exact join.
    """
    sieve = Sieve(dropped, "key")

    @F.pandas_udf("boolean")
    def listed(keys: pd.Series) -> pd.Series:
        return pd.Series(sieve.passes(keys.to_numpy()))

    doubtful = documents.where(listed(key)).select(F.struct("*").alias("row"), key.alias("key"))
    return documents.where(~listed(key)).union(doubtful.join(dropped, "key", "left_anti").select("row.*"))


def salted_left_join(left: DataFrame, right: DataFrame, on: list[str], spread_by: str, salts: int = 16) -> DataFrame:
    """Left join in which the rows of one key are spread over ``salts`` tasks by ``spread_by``.

    ``right`` must be the smaller side with one row for each key; each of its rows is copied once per salt.
    Null keys match null keys.
    """
    salt = F.pmod(F.xxhash64(spread_by), F.lit(salts))
    copies = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in on else F.col(c) for c in right.columns],
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))).alias("_r_salt"),
    )
    same: Column = F.col("_salt") == F.col("_r_salt")
    for c in on:
        same = same & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.withColumn("_salt", salt).join(copies, same, "left").drop("_salt", "_r_salt", *[f"_r_{c}" for c in on])


def fold(column: str, folds: int) -> Column:
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text; null for a null id."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds
