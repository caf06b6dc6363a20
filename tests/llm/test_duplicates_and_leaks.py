"""Near-duplicate groups against a brute-force version, and benchmark items in documents. All texts are made up."""

import itertools
import pathlib
import random

import numpy as np

from casework.llm import common, decontamination, near_duplicates
from casework.session import work_root


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(texts, width, percent=80):
    parent = {k: k for k in texts}

    def top(k):
        while parent[k] != k:
            k = parent[k]
        return k

    sets = {k: _shingles(t, width) for k, t in texts.items()}
    for a, b in itertools.combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((top(a), top(b)))
            parent[y] = x
    return {k: top(k) for k in texts}


def _edited(draw, words, share):
    return " ".join(draw.choice("qrstuv") * 3 + str(draw.random()) if draw.random() < share else w for w in words)


def test_groups_equal_brute_force(spark):
    """A group of copies with few to many edits, so that many similarities lie close to the threshold; chains, copies and short texts."""
    draw = random.Random(5)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    texts = {k: _edited(draw, base, draw.choice([0.005, 0.02, 0.03, 0.05])) for k in range(150)}
    texts |= {200 + k: " ".join(base[4 * k : 4 * k + 60]) for k in range(12)}  # a chain: each like the next
    texts |= {300: None, 301: "", 302: " \n", 303: "One two", 304: "one TWO", 305: "one two three", 306: "É a b c", 307: "é a b c"}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = near_duplicates.group_near_duplicates(spark, rows, width=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == _components(texts, 4)
    assert {r["doc_id"]: r["n_shingles"] for r in found} == {k: len(_shingles(t, 4)) for k, t in texts.items()}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_links_of_texts_far_from_their_centres_are_found(spark):
    """Texts of passages from one pool, a quarter with a near copy. The centres of the bands that two copies share are often far from both."""
    draw, texts = random.Random(1), {}
    for k in range(0, 1500, 2):
        passages = [f"p{p}" for p in draw.sample(range(40), 20)]
        texts[k] = " ".join(passages)
        texts[k + 1] = " ".join([*passages[:18], f"own{k}", f"other{k}"] if k % 8 == 0 else [f"p{p}" for p in draw.sample(range(40), 20)])
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    found = near_duplicates.group_near_duplicates(spark, rows, width=1).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == _components(texts, 1)


def test_tables_on_the_way_are_removed(spark):
    """Of all that is stored to find the copies, only the groups stay."""
    root = pathlib.Path(work_root(spark).removeprefix("file:"), "casework")
    before = set(root.glob("*"))
    docs = spark.createDataFrame([(k, f"one two three four five six {k // 2}") for k in range(6)], "doc_id long, text string")
    kept = near_duplicates.drop_near_duplicates(spark, docs)
    assert [p.name.rsplit("-", 1)[0] for p in set(root.glob("*")) - before] == ["groups"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_sketches_estimate_similarity_of_small_and_large_sets():
    draw = np.random.default_rng(3)
    for size in (10, 2000):
        pool = draw.integers(0, 1 << 63, 3 * size, dtype=np.uint64)
        a, b = near_duplicates.sketches([pool[: 2 * size], pool[size:]])
        assert (a != near_duplicates.EMPTY).all() and abs((a == b).mean() - 1 / 3) < 0.15


def test_empty_documents_table_gives_no_groups(spark):
    rows = spark.createDataFrame([], "doc_id long, text string, node long")
    assert near_duplicates.group_near_duplicates(spark, rows).count() == 0
    assert near_duplicates.drop_near_duplicates(spark, rows).columns == rows.columns


def test_one_row_of_repeated_rows_and_rows_without_id_stays(spark):
    words = [f"w{k}" for k in range(60)]
    text, near, other, third = " ".join(words), " ".join([*words, "end"]), " ".join(words[::-1]), " ".join(words[::7] * 3)
    rows = [(1, text), (1, text), (1, near), (2, text), (None, near), (None, other), (None, other), (None, other + " end"), (3, third), (4, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, kind string")
    kept = [tuple(r) for r in near_duplicates.drop_near_duplicates(spark, docs).collect()]
    assert sorted((k or 0) for k, _, _ in kept) == [0, 1, 3, 4]
    assert {t for k, t, _ in kept if k == 1} <= {text, near} and {t for k, t, _ in kept if k is None} <= {other, other + " end"}


def test_sieve_passes_every_listed_key(spark):
    keys = spark.createDataFrame([(0,), (-5,), (32767,), (32768,), (1 << 40,), (None,)], "k long")
    sieve = common.Sieve(keys, "k")
    assert sieve.passes(np.array([0, -5, 32767, 32768, 1 << 40])).all() and not sieve.passes(np.arange(1, 2000)).any()


ITEM = "A farmer named Alice sells 12 apples for 3 dollars each and walks home with the money she earned from Bob today"


def test_leaks_with_other_values_are_found(spark):
    other = ITEM.replace("Alice", "Carol").replace("12", "450").replace("Bob", "Dave")
    texts = {1: f"intro words here {ITEM} and more", 2: f"so {other}. end", 3: "A farmer named Alice sells hats", 4: None, 5: "", 6: "and 12 Apples 3 Pears " * 50}
    docs = spark.createDataFrame([*texts.items(), (1, texts[1]), (None, ITEM)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, ITEM), (7, ITEM), (8, None), (9, "too short"), (None, ITEM)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed_values"] for r in decontamination.find_leaks(spark, docs, bench).collect()}
    assert found == {(1, 7): 0, (2, 7): 3}
    kept = decontamination.drop_leaks(spark, docs, bench)
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [3, 4, 5, 6]  # the row without an id holds the item too
    assert decontamination.find_leaks(spark, docs, bench.limit(0)).count() == 0


def test_leaks_with_small_changes_are_found(spark):
    total = "12 + 45 - 3 * 7 + 9 - 1 = 8"
    texts = {
        1: ITEM.replace("and walks", "and then walks"),
        2: ITEM.replace("Alice", "Aunt Alice").replace("12", "twelve hundred").replace("Bob", "Uncle Bob"),
        3: ITEM.lower(),
        4: ITEM.replace("dollars each and", "dollars and"),
        5: f"what is {total} then",
        6: "we ask: Name the largest planet, please",
        7: "name the largest city and 13 + 46 - 4 * 8 + 1 - 2 = 9",
        8: ITEM.upper(),
    }
    docs = spark.createDataFrame([(k, f"some words first {t} and others after") for k, t in texts.items()], "doc_id long, text string")
    bench = spark.createDataFrame([(1, ITEM), (2, total), (3, "Name the largest planet")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["at"] for r in decontamination.find_leaks(spark, docs, bench).collect()}
    assert found == {(1, 1): 3, (2, 1): 3, (3, 1): 3, (4, 1): 3, (5, 2): 5, (6, 3): 5, (7, 2): 8, (8, 1): 3}


def test_short_items_count_only_as_whole_lines_or_sentences(spark):
    texts = {1: "She said yes to it all. Then we left", 2: "Is it so? Yes! Then we left", 3: "one\n Yes \ntwo", 4: "yes", 5: "Yes and no", None: "yes."}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, key string")
    bench = spark.createDataFrame([(1, "Yes"), (2, " ")], "item_id long, text string")
    assert {r["doc_id"]: r["at"] for r in decontamination.find_leaks(spark, docs, bench).collect()} == {2: 3, 3: 1, 4: 0}
    assert sorted(r["doc_id"] for r in decontamination.drop_leaks(spark, docs, bench).collect()) == [1, 5]


def test_leaks_are_dropped_by_row(spark):
    docs = spark.createDataFrame([(1, ITEM), (1, "clean words"), (None, f"so {ITEM}"), (None, "other clean words"), (2, None)], "doc_id long, text string")
    bench = spark.createDataFrame([(7, ITEM)], "item_id long, text string")
    assert {r["text"] for r in decontamination.drop_leaks(spark, docs, bench).collect()} == {"clean words", "other clean words", None}
