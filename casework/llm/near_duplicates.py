"""Group documents whose word shingles are at least 80 % equal.

1. Every document's shingle set gets a sketch of 128 coordinates by fast
   similarity sketching: in each round all shingles are hashed into the
   coordinates, until every coordinate holds one. Equal coordinates estimate
   the Jaccard similarity, with concentration bounds even for short texts.
2. Documents with equal sets become one. Bands of four coordinates bring
   similar sets together: of sets at 80 %, one pair in 20 million shares no band.
3. In each band all sets are compared, exactly, with one centre only: the set
   that shares most bands with others. A group of near copies thus costs one
   comparison for each member, not one for each pair.
4. What a centre can hide is a link between two sets of a band of which one is
   too far from it. Only the groups where that can be get sharper bands, of eight coordinates, which bring
   together few sets below 70 %. Two linked sets that their new centre still hides must share
   edits against it, so they are found by joining those edits (see ``_links_past_centres``).
5. Linked sets form connected components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casework.llm.common import (
    Sieve, WordValues, map_chunks, mixed, passing_tables, salted_left_join, saved, split_words, window_hashes, without_keys, word_hash,
)

COORDINATES, BAND_ROWS = 128, 4
#: Sharper bands: of sets at 80 %, one pair in 40 million shares none of them.
SHARP_BANDS, SHARP_ROWS = 96, 8
#: Comparisons with one centre that share a task.
PER_CENTRE = 512
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: list[bytes | None], width: int, values: WordValues) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; the whole sequence of a text of fewer than ``width`` words."""
    words, bounds = split_words([t.lower() if t else t for t in texts])
    hashes = values(words)[:, 0]
    windows = window_hashes(hashes, width)
    out = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= width:
            out.append(np.unique(windows[start : end - width + 1]))
        else:
            out.append(mixed(window_hashes(hashes[start:end], end - start) + np.uint64(end - start)) if end > start else hashes[:0])
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of COORDINATES for each set, by rounds of hashed bin placement.

    Round r hashes every element to a coordinate and a value; a coordinate takes the least value of the first round
    that reaches it. From round COORDINATES on, a round serves one coordinate alone, so all fill. Empty sets stay EMPTY.
    """
    t = COORDINATES
    out = np.full(len(sets) * t, EMPTY)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    for r in range(2 * t):
        if not len(items):
            break
        values = mixed(items + np.uint64(r * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF))
        places = owner * t + ((values >> np.uint64(57)).astype(np.int64) if r < t else r - t)
        found = np.full(len(out), EMPTY)
        np.minimum.at(found, places, mixed(values))
        out = np.where(out == EMPTY, found, out)
        unfilled = (out.reshape(-1, t) == EMPTY).any(axis=1)[owner]
        items, owner = items[unfilled], owner[unfilled]
    return out.reshape(-1, t)


#: The coordinates of each band: consecutive ones for the first bands, fixed random choices for the sharper ones.
BANDS = np.arange(COORDINATES).reshape(-1, BAND_ROWS)
SHARPER = np.stack([np.random.default_rng(k).choice(COORDINATES, SHARP_ROWS, replace=False) for k in range(SHARP_BANDS)])


def band_keys(sketch: np.ndarray, bands: np.ndarray = BANDS) -> np.ndarray:
    """One signed 64-bit key for each band of each row; keys of different bands differ."""
    keys = np.broadcast_to(np.arange(len(bands), dtype=np.uint64) + np.uint64(1), (len(sketch), len(bands))).copy()
    for column in bands.T:
        keys = mixed(keys + sketch[:, column])
    return keys.view(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.array([word_hash(w) for w in words], np.uint64).reshape(-1, 1)


def sketch_documents(documents: DataFrame, width: int) -> DataFrame:
    """Size, identity and band keys of every document's shingle set; identity null and no bands without words."""

    def make():
        values = WordValues(_hashes)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            sets = shingle_sets(batch.column("text").to_pylist(), width, values)
            keys = band_keys(sketches(sets))
            full = [len(s) > 0 for s in sets]
            identity = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if f else None for s, f in zip(sets, full)]
            bands = pa.array([k if f else [] for k, f in zip(keys, full)], pa.list_(pa.int64()))
            sizes = pa.array([len(s) for s in sets], pa.int64())
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(identity, pa.binary()), bands], ["doc_id", "n_shingles", "identity", "bands"])

        return work

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_chunks(rows, make, "doc_id long, n_shingles long, identity binary, bands array<long>")


def _sets_of(documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """``node, shingles`` for all documents listed in ``nodes`` and a few others, which the joins with pairs leave out.

    A sieve skips the rest before their text is split. An exact join here would send every set once more.
    """
    sieve = Sieve(nodes, "node", bits=1 << 26)

    def make():
        values = WordValues(_hashes)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            batch = batch.filter(pa.array(sieve.passes(batch.column("doc_id").to_numpy(zero_copy_only=False))))
            sets = shingle_sets(batch.column("text").to_pylist(), width, values)
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["node", "shingles"])

        return work

    rows = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_chunks(rows, make, "node long, shingles array<long>")


def _sharper_bands(sets: DataFrame) -> DataFrame:
    """``node, band`` for the sharper bands of ``sets``."""

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = band_keys(sketches([np.asarray(s, np.int64).view(np.uint64) for s in batch.column("shingles").to_pylist()]), SHARPER)
            return pa.RecordBatch.from_arrays([batch.column("node"), pa.array(list(found), pa.list_(pa.int64()))], ["node", "bands"])

        return work

    return map_chunks(sets, make, "node long, bands array<long>").select("node", F.explode("bands").alias("band"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of (centre, node) with the sizes of both sets and of their intersection, and both sets.

    A centre's set is sent once for every PER_CENTRE of its pairs, so the pairs of a common centre spread over many tasks.
    """
    parts = pairs.groupBy("centre").agg(F.ceil(F.count("*") / PER_CENTRE).alias("parts"))
    dealt = pairs.join(parts, "centre").select("centre", "node", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    centres = sets.join(parts.withColumnRenamed("centre", "node"), "node").select(
        F.col("node").alias("centre"), F.col("shingles").alias("centre_shingles"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    )
    common = F.size(F.array_intersect("shingles", "centre_shingles"))
    return dealt.join(sets, "node").join(centres, ["centre", "part"]).withColumn("common", common).withColumn(
        "either", F.size("shingles") + F.size("centre_shingles") - F.col("common")
    )


def _alike(percent: int) -> Column:
    return 100 * F.col("common") >= percent * F.col("either")


def components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links (a, b): the smallest node reachable. Rounds grow with the log of a chain's length."""
    both = saved(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(spark, both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        own = labels.join(near, F.col("node") == F.col("a"), "left").select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("_n"), F.col("component").alias("_c"))
        moved = saved(spark, own.join(jump, F.col("next") == F.col("_n"), "left").select("node", "old", F.least("next", "_c").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where("component < old").isEmpty():
            return labels


def _centre_pairs(spark: SparkSession, bands: DataFrame) -> DataFrame:
    """Distinct (centre, node) over all bands with two sets or more."""
    dealt = bands.repartition("band")
    # Counting nodes, not rows, needs the same columns as the join, so Spark sends the bands once for both.
    shared = dealt.groupBy("band").agg(F.count("node").alias("members")).where("members > 1")
    members = saved(spark, dealt.join(shared, "band"), "band-members")
    weights = members.groupBy("node").agg(F.sum("members").alias("weight"))
    centres = members.join(weights, "node").groupBy("band").agg(F.max_by("node", F.struct("weight", -F.col("node"))).alias("centre"))
    return saved(spark, members.join(centres, "band").where("node != centre").select("centre", "node").distinct(), "centre-pairs")


def _hiding_groups(pairs: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (centre, node, common, either, ...) around centres that may hide a link, with ``group`` and ``open``.

    ``group`` is the component known so far. A set is open if nothing links it with the centre. A centre hides nothing if
    no set around it is open, or if all of them are in one component.
    """
    label = lambda side: found.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
    placed = (
        pairs.join(label("node"), "node", "left").join(label("centre"), "centre", "left")
        .withColumn("group", F.coalesce("node_component", "node"))
        .withColumn("open", ~_alike(percent) & (F.col("group") != F.coalesce("centre_component", "centre")))
    )
    busy = placed.groupBy("centre").agg(F.bool_or("open").alias("any_open"), F.min("group").alias("least"), F.max("group").alias("most"))
    return placed.join(busy.where("any_open AND least < most").select("centre"), "centre", "left_semi")


def _links_past_centres(spark: SparkSession, compared: DataFrame, sets: DataFrame, found: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one band of which one, b's partner ``a``, is not linked with the centre.

    Let D(x) be the elements in which x differs from the centre c, and x, y be linked at similarity t or more. D(x) and D(y) differ
    in at most k (|x| + |y|) elements, where k = (1 - t) / (1 + t), and in at most |x| (1 - t) / t. If x and c are not linked, D(x)
    holds more than (|D(y)| + k (|c| - |y|)) / 2 elements of D(y); so the two meet. Take both in one order: first the elements that
    sets of one component alone hold, then the others, rarest first. Before their first common element each can hold only elements
    that the other lacks, so that element is among as many of each as it may lack, and one more. All that they share lies from there
    on, so a pair with too few elements left in either is none. Sets already in one component need no further link.
    This holds however far x and y are from the centre.
    """
    near = saved(spark, _hiding_groups(compared, found, percent), "hiding-groups")
    edits = saved(spark, near.select("centre", "node", "group", "open", "smaller", "size", F.size("edits").alias("n_edits"), F.explode("edits").alias("edit")), "edits")
    # Only edits shared by sets of different components can link them.
    shared = edits.groupBy("centre", "edit").agg(F.count("*").alias("holders"), F.min("group").alias("least"), F.max("group").alias("most"))
    held = edits.join(shared.where("least < most").select("centre", "edit", "holders"), ["centre", "edit"])
    own = Window.partitionBy("centre", "node")
    left = F.count("*").over(own) - F.row_number().over(own.orderBy("holders", "edit"))
    k = (100 - percent) / (100 + percent)
    indexed = F.col("n_edits") - F.floor((F.col("n_edits") + k * F.col("smaller") + 1e-6) / 2)
    asking = F.floor(F.col("size") * (100 - percent) / percent + 1e-6) + 1
    ranked = held.withColumn("left", left).withColumn("rank", F.col("n_edits") - F.col("left"))
    first = ranked.select("*", (F.col("rank") <= indexed).alias("indexed"), (F.col("open") & (F.col("rank") <= asking)).alias("asking"))
    first = saved(spark, first.where("indexed OR asking"), "first-edits")
    # Twice the elements that a set must share with another of its kind are the sum of both sides' ``due``.
    side = lambda name: F.struct("node", "group", "left", (F.col("n_edits") - k * F.col("size")).alias("due")).alias(name)
    asked, index = (first.where(kind).select("centre", "edit", side(name)) for kind, name in (("asking", "a"), ("indexed", "b")))
    enough = 2 * (F.least("a.left", "b.left") + 1) + 1e-6 >= F.col("a.due") + F.col("b.due")
    pairs = asked.join(index, ["centre", "edit"]).where("a.group != b.group").where(enough).select(F.col("a.node").alias("centre"), F.col("b.node").alias("node")).distinct()
    return _compared(saved(spark, pairs, "edit-pairs"), sets).where(_alike(percent)).select(F.col("centre").alias("a"), F.col("node").alias("b"))


def _all_links(spark: SparkSession, documents: DataFrame, bands: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, component`` of all sets that are linked with another; ``bands`` has ``node, band``."""
    as_links = lambda pairs: pairs.where(_alike(percent)).select(F.col("centre").alias("a"), F.col("node").alias("b"))
    pairs = _centre_pairs(spark, bands)
    sets = saved(spark, _sets_of(documents, pairs.select("node").union(pairs.select("centre")), width), "shingle-sets")
    compared = saved(spark, _compared(pairs, sets).select("centre", "node", "common", "either"), "compared")
    links = as_links(compared)
    found = components(spark, links)

    hiding = _hiding_groups(compared, found, percent)
    hidden = saved(spark, hiding.select("node").union(hiding.select("centre")).distinct(), "hidden-sets")
    if hidden.isEmpty():
        return found
    near = saved(spark, sets.join(hidden, "node", "left_semi"), "hidden-shingles")
    edits = F.concat(F.array_except("shingles", "centre_shingles"), F.array_except("centre_shingles", "shingles"))
    size = F.size("shingles")
    closer = saved(
        spark,
        _compared(_centre_pairs(spark, _sharper_bands(near)), near).select(
            "centre", "node", "common", "either", size.alias("size"), (F.size("centre_shingles") - size).alias("smaller"), edits.alias("edits")
        ),
        "compared-closer",
    )
    links = saved(spark, links.union(as_links(closer)), "all-links")
    found = components(spark, links)
    more = saved(spark, _links_past_centres(spark, closer, near, found, percent), "more-links")
    return found if more.isEmpty() else components(spark, links.union(more))


def group_near_duplicates(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``documents``: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of distinct ``width``-word shingles (A-Z in lower case) share ``percent``
    of their union. ``component_id`` is the smallest id reachable over links; ``kept`` marks that document.
    Documents without words are linked with nothing. A repeated id counts as one document with the links of all its
    rows. A null id has no component and is kept. No documents give no rows.
    """
    sketched = saved(spark, sketch_documents(documents, width), "sketches")
    known = sketched.where("doc_id IS NOT NULL AND identity IS NOT NULL")
    distinct = saved(
        spark, known.groupBy("identity").agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("copies")), "distinct-sets"
    )
    found = _all_links(spark, documents, distinct.select("node", F.explode("bands").alias("band")), width, percent)
    grouped = distinct.join(found, "node", "left").where("copies > 1 OR component IS NOT NULL").select("identity", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return salted_left_join(sketched.drop("bands"), grouped, ["identity"], "doc_id").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near-duplicates, that of the smallest id; all columns stay.

    Rows without an id are compared like all others and come after those with one. Rows that repeat an id and text count once.
    Columns may have any names.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62))
    with passing_tables(spark):
        groups = saved(spark, group_near_duplicates(spark, documents.select(key.alias("doc_id"), "text"), width, percent), "groups", keep=True)
    copies = groups.where("NOT kept").select(F.col("doc_id").alias("key")).distinct()
    repeated = groups.where("kept").groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("n")).where("n > 1").select("key")
    if repeated.isEmpty():
        return without_keys(documents, key, copies)
    # Rows that share one kept id are compared with each other, each under a key of its own.
    rows = documents.select(F.struct("*").alias("row"), key.alias("key"), F.xxhash64("doc_id", "text").alias("own"), "text")
    rows = saved(spark, rows.join(repeated, "key", "left_semi").dropDuplicates(["own"]), "repeated-rows")
    again = group_near_duplicates(spark, rows.select(F.col("own").alias("doc_id"), "text"), width, percent).where("NOT kept").select(F.col("doc_id").alias("own"))
    return without_keys(documents, key, copies.union(repeated)).union(rows.join(again, "own", "left_anti").select("row.*"))
