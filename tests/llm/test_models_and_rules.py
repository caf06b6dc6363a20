"""Classifiers by held-out accuracy, quality rules against a plain count. All texts are made up."""

import os
import random
import re

from casework.llm import jobs, language, quality_model, quality_rules


def test_language_of_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in jobs.document_languages(spark, root).collect() if r["held_out"]]
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.98 * len(held) > 0


def test_forward_sums_all_segmentations():
    table = language.PieceTable(["a", "b", "ab", "▁", "▁a"])
    chance = dict(zip(table.pieces, (0.1, 0.2, 0.3, 0.15, 0.25)))
    import numpy as np

    model = language.LanguageModel(table, ["x"], np.array([[*chance.values(), 0.0]]).T)
    by_hand = chance["▁a"] * chance["b"] + chance["▁"] * (chance["ab"] + chance["a"] * chance["b"])
    log, runs = model.describe([b"AB."])[0]
    assert runs == 1 and abs(np.exp(log) - by_hand) < 1e-12


def test_language_of_odd_rows(spark):
    pieces = language.read_pieces(jobs.vocabulary(language.VOCABULARY))
    rows = spark.createDataFrame([(1, "the house of the king", "en"), (2, "das Haus des Königs", "de"), (3, None, "en"), (4, "12 %", None), (5, "x" * 100_000, None)], "doc_id long, text string, lang string")
    model = language.fit(spark, rows, pieces)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(spark, rows, model).collect()}
    assert (found[1], found[2], found[3], found[4]) == ("en", "de", "und", "und") and found[5] in ("en", "de")
    assert sorted(r["doc_id"] for r in language.drop_unidentified(spark, rows, model).collect())[:2] == [1, 2]
    empty = language.fit(spark, rows.limit(0), pieces)
    assert {r["lang_pred"] for r in language.identify(spark, rows, empty).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    truth = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    held = [r for r in jobs.quality_scores(spark, root).collect() if r["held_out"] and r["doc_id"] in truth]
    assert sum(r["predicted"] == truth[r["doc_id"]] for r in held) >= 0.95 * len(held) > 0


def test_quality_without_labels_is_undecided(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a a a")], "doc_id long, text string")
    model = quality_model.fit(rows, spark.createDataFrame([], "doc_id long, quality int"))
    assert {(r["score"], r["predicted"]) for r in quality_model.score_quality(spark, rows, model).collect()} == {(0.5, 1)}


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_rule_counts_equal_a_plain_count(spark):
    draw = random.Random(2)
    texts = [None, "", "a\n\na \na\n", "é è x\x1cy", "x " * 30, "one two three four five six seven eight " * 2]
    texts += [" ".join(draw.choice(["a", "b", "c|", "%d", "é\n"]) for _ in range(draw.randrange(200))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    found = quality_rules.judge_quality(spark, rows).collect()
    assert len(found) == len(texts)
    for r in found:
        n = _counts(texts[r["doc_id"]])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == n
        assert r["base_failed"] == (n[0] < 20 or 100 * n[4] > 30 * n[0]) and not (r["base_failed"] and r["kept"])


def test_thresholds_follow_the_source(spark):
    """Code has many symbols: ordinary in a source of code, an outlier among prose."""
    draw = random.Random(4)
    text = lambda symbols: " ".join(f"w{draw.randrange(9999)}" + "%" * (draw.random() < symbols) for _ in range(60))
    rows = [(i, text(0.6), "en", "code") for i in range(80)] + [(100 + i, text(0.01), "en", "prose") for i in range(80)] + [(500, text(0.9), "en", "prose")]
    kept = {r["doc_id"] for r in quality_rules.judge_quality(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect() if r["kept"]}
    assert kept == {r[0] for r in rows} - {500}


def test_verdicts_do_not_depend_on_how_rows_are_dealt(spark):
    draw = random.Random(6)
    rows = [(k, " ".join("w" * draw.randrange(1, 9) + "%" * (draw.random() < k / 900) for _ in range(40)), draw.choice(["en", None]), draw.choice("ab")) for k in range(600)]
    rows += [(700 + k, "%%%% " * 30 + f"w{k}", "en", "a") for k in range(3)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, lang string, source string")
    found = [sorted(map(tuple, quality_rules.judge_quality(spark, docs.repartition(n)).collect()), key=repr) for n in (1, 3, 7)]
    assert found[0] == found[1] == found[2] and {r[-2] for r in found[0]} == {True, False}
    assert quality_rules.judge_quality(spark, docs.limit(0)).count() == 0


def test_number_signs_are_no_letters(spark):
    pieces = language.read_pieces(jobs.vocabulary(language.VOCABULARY))
    rows = spark.createDataFrame([(1, "das Haus", "de"), (2, "the house", "en"), (3, "5² ½ ³", None)], "doc_id long, text string, lang string")
    model = language.fit(spark, rows, pieces)
    assert [r["lang_pred"] for r in language.identify(spark, rows, model).collect()] == ["de", "en", "und"]


def test_every_row_is_judged_by_its_own_text(spark):
    """Rows that repeat an id or have none, and columns with names that a join might use."""
    pieces = language.read_pieces(jobs.vocabulary(language.VOCABULARY))
    texts = [(1, "the house of the king"), (1, None), (None, "das Haus des Königs"), (None, "12 %"), (2, "")]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in texts], "doc_id long, text string, key string, lang string")
    model = language.fit(spark, spark.createDataFrame([(1, texts[0][1], "en"), (2, texts[2][1], "de")], "doc_id long, text string, lang string"), pieces)
    kept = language.drop_unidentified(spark, docs, model)
    assert kept.columns == docs.columns and {r["text"] for r in kept.collect()} == {texts[0][1], texts[2][1]}
