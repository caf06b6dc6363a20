"""Find benchmark questions in documents, also with other numbers, names or units.

Every word becomes a template token: numbers, capitalised names and units of
measure become typed placeholders, and a run of one type, as in "twelve hundred"
or "Uncle Bob", a single one. A second form of each text takes names as words in
lower case, so that copies in other capitals are found too.
Windows of eight tokens are joined by hash; a shorter question is one window.
A question counts as found where at least half of its windows of one form lie close
together, also with words put in or left out between them, and where its values were
replaced consistently, each by one other throughout, as in a re-parameterised copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.common import Sieve, WordValues, map_chunks, mixed, saved, split_words, window_hashes, without_keys, word_hash

WINDOW = 8
#: A window with fewer words besides its placeholders must match word for word, so that tables and lists of names do not match each other.
LEAST_LITERALS = 4
LEAST_SHARE = 0.5
#: Replacements that may contradict an earlier one of the same value, as a share of all.
MOST_INCONSISTENT = 0.25

UNITS = frozenset(
    b"mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs pound pounds oz ounce ounces ton tons "
    b"ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    b"mph kph cent cents dollar dollars euro euros percent degree degrees kelvin joule joules watt watts volt volts".split()
)
NUMBER_WORDS = frozenset(
    b"zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
    b"twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
_NUMBER = re.compile(rb"[$+-]?[0-9][0-9.,:/]*%?")
_EDGES = b".,;:!?\"'()[]{}*_"
LITERAL, NUMBER, NAME, UNIT = range(4)
#: Words from which an item counts inside a sentence too. Shorter ones stand in too many texts.
PHRASE_WORDS = 4
_ENDS = re.compile(rb"(?<=[.!?])\s+|[\r\n]+")


def template_token(word: bytes) -> tuple[int, bytes]:
    """The type of a word, and the letters by which it is compared: its own for a literal, none for a placeholder."""
    core = word.strip(_EDGES)
    if _NUMBER.fullmatch(core) or NUMBER_WORDS.issuperset(core.lower().split(b"-")):
        return NUMBER, b""
    if core.lower() in UNITS:
        return UNIT, b""
    if core.decode("utf-8", "replace")[:1].isupper():
        return NAME, b""
    return LITERAL, core or word


def _describe(words: list[bytes]) -> np.ndarray:
    """Template hash, type, and hash of the letters in lower case."""
    rows = []
    for word in words:
        kind, letters = template_token(word)
        plain = (word.strip(_EDGES) or word).decode("utf-8", "replace").lower().encode()
        rows.append((word_hash(b"%d " % kind + letters), kind, word_hash(plain)))
    return np.array(rows, np.uint64).reshape(-1, 3)


def _windows(hashes: np.ndarray, kinds: np.ndarray, plain: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` tokens; by their own letters where too few are no placeholders."""
    filled = np.concatenate([[0], np.cumsum(kinds != LITERAL)])
    few = width - (filled[width:] - filled[:-width]) < LEAST_LITERALS
    return np.where(few, mixed(window_hashes(plain, width)), window_hashes(hashes, width))


def template_windows(texts: DataFrame, key: str, sieve: Sieve | None = None, widths: tuple[int, ...] = ()) -> DataFrame:
    """Windows of each whole text: ``key``, form, width, place in tokens and in words, tokens of the text, hash, and the words at its placeholders.

    Without ``widths`` they have WINDOW tokens, or all of a shorter text; else each of these widths. With a sieve, only windows that pass it.
    """
    names = [key, "form", "width", "at", "word", "n_tokens", "window", "slots"]

    def make():
        values = WordValues(_describe)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            words, bounds = split_words(batch.column("text").to_pylist())
            template, types, plain = values(words).T
            columns = [[] for _ in names]
            for form in (0, 1):
                kinds = np.where(types == NAME, LITERAL, types) if form else types
                begins = kinds == LITERAL
                begins[1:] |= kinds[1:] != kinds[:-1]
                begins[bounds[:-1][bounds[:-1] < len(words)]] = True
                first = np.flatnonzero(begins)
                if not len(first):
                    continue
                hashes = np.where(kinds == LITERAL, plain, template) if form else template
                hashes, kinds, letters = hashes[first], kinds[first], np.add.reduceat(plain, first)
                ends, edges = np.append(first, len(words)), np.searchsorted(first, bounds)
                for width in widths or range(1, WINDOW + 1):
                    if width > len(first):
                        continue
                    found = _windows(hashes, kinds, letters, width) + np.uint64(form)
                    at = np.flatnonzero(sieve.passes(found)) if sieve else np.arange(len(found))
                    text = np.searchsorted(edges, at, side="right") - 1
                    size = edges[text + 1] - edges[text]
                    keep = at + width <= edges[text + 1]  # windows do not reach into the next text
                    if not widths and width < WINDOW:
                        keep &= size == width
                    at, text, size = at[keep], text[keep], size[keep]
                    slots = [[b" ".join(w.strip(_EDGES) for w in words[ends[j] : ends[j + 1]]).decode("utf-8", "replace").lower() for j in range(i, i + width) if kinds[j] != LITERAL] for i in at]
                    ids = batch.column(key).take(pa.array(text, pa.int64())).to_pylist()
                    new = (ids, [form] * len(at), [width] * len(at), at - edges[text], first[at] - bounds[text], size, found[at].view(np.int64), slots)
                    for column, more in zip(columns, new):
                        column.extend(more)
            return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:-1]], pa.array(columns[-1], pa.list_(pa.string()))], names)

        return work

    schema = ", ".join(f"{n} long" for n in names[:-1]) + ", slots array<string>"
    return map_chunks(texts.select(F.col(key).cast("long"), F.col("text").cast("binary")), make, schema)


def _sentences(text: bytes | None) -> Iterator[tuple[int, bytes]]:
    """Lines and sentences of fewer than PHRASE_WORDS words: their first word's place and their words in lower case."""
    at = 0
    for sentence in _ENDS.split(text or b""):
        words = sentence.split()
        if 0 < len(words) < PHRASE_WORDS and (plain := b" ".join(w.strip(_EDGES) for w in words).decode("utf-8", "replace").lower().encode().strip()):
            yield at, plain
        at += len(words)


def _short_sentences(texts: DataFrame, key: str, sieve: Sieve | None = None) -> DataFrame:
    """``key, at, sentence`` (a hash) for the short lines and sentences of each text."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = [(k, at, word_hash(s)) for k, text in zip(batch.column(key).to_pylist(), batch.column("text").to_pylist()) for at, s in _sentences(text)]
            keys, places, hashes = zip(*rows) if rows else ((), (), ())
            hashes = np.array(hashes, np.uint64)
            passed = sieve.passes(hashes) if sieve else np.ones(len(hashes), bool)
            columns = pa.array(keys, pa.int64()), pa.array(places, pa.int64()), pa.array(hashes.view(np.int64))
            return pa.RecordBatch.from_arrays(list(columns), [key, "at", "sentence"]).filter(pa.array(passed))

        return work

    return map_chunks(texts.select(F.col(key).cast("long"), F.col("text").cast("binary")), make, f"{key} long, at long, sentence long")


def find_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: doc_id, item_id, at (first word of the best match), n_windows and item_windows (matched and in the item),
    changed_values (placeholders filled differently). Clean documents have no row.
    Null or empty texts match nothing. An item of fewer than PHRASE_WORDS words counts only where it is a whole line or sentence. Rows with a null id are
    skipped, as no result could name them. Repeated rows count once. An empty table on either side gives no rows.
    """
    named = benchmark.where("item_id IS NOT NULL")
    is_short = F.size(F.filter(F.split(F.trim("text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")) < PHRASE_WORDS
    found = _find_templates(spark, documents, named.where(~is_short))
    short = saved(spark, _short_sentences(named.where(is_short), "item_id").select("item_id", "sentence").distinct(), "short-items")
    if short.isEmpty():
        return found
    whole = _short_sentences(documents.where("doc_id IS NOT NULL"), "doc_id", Sieve(short, "sentence")).join(short, "sentence")
    one = F.lit(1).cast("long")
    return found.union(whole.groupBy("doc_id", "item_id").agg(F.min("at").alias("at"), one, one, F.lit(0).cast("long")))


def _find_templates(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold an item, with the columns of ``find_leaks``, by the windows they share."""
    items = saved(spark, template_windows(benchmark, "item_id").distinct(), "benchmark-windows")
    sizes = items.groupBy("item_id", "form").agg(F.countDistinct("at").alias("item_windows"), F.greatest(F.lit(1), F.floor(F.max("n_tokens") / 2)).alias("reach"))
    widths = tuple(sorted(r["width"] for r in items.select("width").distinct().collect())) or (WINDOW,)
    hits = template_windows(documents.where("doc_id IS NOT NULL"), "doc_id", Sieve(items, "window"), widths).select("doc_id", "at", "word", "window", "slots").distinct()
    own = items.select("item_id", "form", "window", F.col("at").alias("item_at"), F.col("word").alias("item_word"), F.col("slots").alias("item_slots"))
    pairs = F.arrays_zip(F.col("item_slots").alias("old"), F.col("slots").alias("new"))
    contradictions = F.size("filled") - F.size(F.array_distinct(F.transform("filled", lambda p: p["old"])))
    # Windows of an unbroken copy share the shift between the places in document and item.
    unbroken = (
        hits.join(own, "window")
        .groupBy("doc_id", "item_id", "form", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("filled"), F.min_by(F.col("word") - F.col("item_word"), "at").alias("start"))
        .where(contradictions <= MOST_INCONSISTENT * F.size("filled"))
        .join(sizes, ["item_id", "form"])
    )
    # Words put in or left out change the shift. Shifts up to half an item apart share one of two overlapping stretches.
    block = F.floor(F.col("shift") / F.col("reach"))
    stretch = lambda joined, place: F.struct(F.lit(joined).alias("joined"), place.cast("long").alias("place"))
    # One changed word breaks all windows that hold it; they count where windows on both sides of it match.
    reached = F.zip_with("places", F.slice("places", 2, F.size("places")), lambda a, b: F.when(b - a <= WINDOW + 1, b - a).otherwise(F.lit(1).cast("long")))
    copies = (
        unbroken.withColumn("stretch", F.explode(F.array(stretch(False, F.col("shift")), stretch(True, block), stretch(True, block - 1))))
        .groupBy("doc_id", "item_id", "form", "stretch", "item_windows")
        .agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("places"),
            F.array_distinct(F.flatten(F.collect_list("filled"))).alias("filled"),
            F.greatest(F.lit(0), F.min_by("start", F.array_min("places"))).cast("long").alias("at"),
        )
        .where(F.aggregate(reached, F.lit(0).cast("long"), lambda total, n: total + n) >= LEAST_SHARE * F.col("item_windows"))
        .withColumn("n_windows", F.size("places").cast("long"))
        .withColumn("changed_values", F.size(F.filter("filled", lambda p: p["old"] != p["new"])).cast("long"))
    )
    best = F.max_by(F.struct("at", "n_windows", "item_windows", "changed_values"), F.struct("n_windows", -F.col("changed_values"), -F.col("form"), -F.col("at")))
    return copies.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")


def drop_leaks(spark: SparkSession, documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark item; all other rows and all columns stay.

    Every row is judged by its own text, also where ids repeat or are null.
    """
    key = F.xxhash64("doc_id", "text")
    leaked = find_leaks(spark, documents.select(key.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("key")).distinct()
    return without_keys(documents, key, saved(spark, leaked, "leaked"))
