"""The whole pipeline on a few documents. All texts are made up."""

import random

import corpus_pipeline

WORDS = {"en": "the house of king and river old stone was seen by many people", "de": "das Haus des Königs und der alte Stein am Fluss wurde gesehen"}


def _text(draw, lang, n=120):
    return " ".join(draw.choice(WORDS[lang].split()) for _ in range(n))


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark, scratch):
    draw = random.Random(8)
    item = _text(draw, "en", 30)
    clean = {k: _text(draw, draw.choice(["en", "de"])) for k in range(40)}
    odd = {100: clean[3] + " end", 101: f"{_text(draw, 'en', 40)} {item} and more", 102: None, 103: "12 % 34", 104: _text(draw, "en") + " jane@example.org"}
    rows = [(k, t, "de" if "der" in (t or "") else "en", "web", len(t or "")) for k, t in {**clean, **odd}.items()]
    docs = spark.createDataFrame([*rows, rows[5], (None, item, "en", "web", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = sorted(r["doc_id"] if r["doc_id"] is not None else -1 for r in docs.collect())
    everyone = [*range(40), 104]
    assert kept["identify_language"] == sorted([-1, 5, *everyone, 100, 101])
    assert kept["remove_near_duplicates"] == sorted([-1, *everyone, 101])
    assert kept["remove_benchmark_leaks"] == kept["mask_personal_data"] == everyone
    assert docs.where("doc_id = 104").first()["text"].endswith(" <EMAIL>")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert sorted({p["doc_id"] for p in pieces}) == everyone and sum(p["length"] for p in pieces) == sum({p["doc_id"]: p["doc_tokens"] for p in pieces}.values())
