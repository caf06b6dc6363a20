"""Shards, packed sequences and web archives: laws and exact round trips. All pages and texts are made up."""

import hashlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from casework.llm import jobs, packing, sharding, warc


def test_shards_are_even_gapless_and_stable(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"), F.lit(1).alias("size")).unionByName(
        spark.createDataFrame([(None, None, 1), (5, "again", 1)], "doc_id long, text string, size int")
    )
    placed = sharding.assign_shards(rows, 16).toPandas()
    assert len(placed) == 20_002 and placed.groupby("shard").size().between(1100, 1400).all()
    assert all(sorted(g["slot"]) == list(range(len(g))) for _, g in placed.groupby("shard"))
    assert ((placed["shard"] == placed["grown_shard"]) | (placed["grown_shard"] == 16)).all()
    assert abs((placed["grown_shard"] == 16).mean() - 1 / 17) < 0.01
    assert set(placed["size"]) == {1, 3, 6}
    assert sharding.assign_shards(rows.limit(0)).count() == 0
    assert "Python" not in sharding.assign_shards(rows)._jdf.queryExecution().executedPlan().toString()


def test_written_shards_hold_every_row(spark, scratch):
    rows = spark.range(500).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    sharding.write_shards(rows, f"{scratch}/shards", shards=3, files_per_shard=2)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select("doc_id").distinct().count() == back.count() == 500 and back.select("shard").distinct().count() == 3


def test_packed_tokens_are_those_of_the_whole_text(spark):
    path = jobs.vocabulary(packing.VOCABULARY)
    texts = [None, "", "It's OK... («Été».) 3.14 don't!!", "É. Σς. İ. “X.” a\x1cb \x01 c d", "word, " * 3000, "x" * 5000, "<|endoftext|> same", "the The THE."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    pieces = packing.pack(spark, rows, path, length=64)
    found = pieces.toPandas().sort_values(["doc_id", "start"])
    tokenizer = Tokenizer.from_file(path)
    for k, own in found.groupby("doc_id"):
        expected = [*tokenizer.encode(texts[k] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert np.frombuffer(b"".join(own["ids"]), "<u4").tolist() == expected and set(own["doc_tokens"]) == {len(expected)}
        assert own["start"].tolist() == (own["length"].cumsum() - own["length"]).tolist()
    rows = packing.sequences(pieces).toPandas().sort_values("sequence_id")
    assert [len(i) // 4 for i in rows["ids"]][:-1] == [64] * (len(rows) - 1) and rows["sequence_id"].tolist() == list(range(len(rows)))
    assert packing.pack(spark, spark.createDataFrame([], "doc_id long, text string"), path).count() == 0


def test_a_word_is_tokenized_once_for_all_its_uses():
    with open(jobs.vocabulary(packing.VOCABULARY), encoding="utf-8") as file:
        encode = packing.WordEncoder(file.read())
    tokenizer, asked = encode._tokenizer, []
    model = SimpleNamespace(tokenize=lambda word: asked.append(word) or tokenizer.model.tokenize(word))
    encode._tokenizer = SimpleNamespace(model=model, encode_batch_fast=tokenizer.encode_batch_fast)
    texts = ["Word, other word.", None, " 'other'. “other”. other!?\n", ""] * 400
    ids = encode(pa.array([t and t.encode() for t in texts], pa.binary()))
    assert [np.frombuffer(i, "<u4").tolist() for i in ids.to_pylist()] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sorted(filter(None, asked)) == ["other", "word"]


def test_archives_give_back_every_page(spark, scratch):
    large, odd = "<p>é</p>" * 40, "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 5
    pages = [(9, "http://a/ b\r\nX: y", large), (4, None, large), (7, "u", large), (1, "u", "small"), (2, "u", "small"), (3, "u", None), (5, "u", odd), (6, "u", "x" * 2_000_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    records = warc.read_records(spark, f"{scratch}/warc")
    assert records.count() == 3 * len(pages)
    captures = warc.assemble_captures(records)
    assert captures.where("request IS NULL OR metadata IS NULL").count() == 0
    found = {r["page_id"]: tuple(r)[1:] for r in warc.capture_summary(captures).collect()}
    for page, _, html in pages:
        data = (html or "").encode()
        first = 4 if html == large and page != 4 else None
        assert found[page] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first)


def test_no_pages_give_no_captures(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert warc.assemble_captures(warc.read_records(spark, f"{scratch}/none")).count() == 0


def test_a_page_captured_again_with_other_content(spark, scratch):
    html = "<p>" + "x" * 200
    pages = [(1, "http://a.org/x y\t?q", html), (5, "http://b.org", html), (5, "http://b.org", html + "y"), (5, None, html)]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/again")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/again"))
    found = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in warc.capture_summary(captures).collect())
    assert found == [(1, 203, "response", None), (5, 203, "revisit", 1), (5, 203, "revisit", 1), (5, 204, "response", None)]
    first = captures.where("target_uri LIKE '%a.org%'").select("request.content", "target_uri").first()
    assert first["content"].startswith("GET /x%20y%09?q HTTP/1.1") and first["target_uri"] == "http://a.org/x%20y%09?q"


def test_records_are_parsed_from_parts_of_any_size():
    record = lambda body: b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    bodies = [b"", b"a\r\n\r\nb", b"x" * 500, b"end"]
    archive = b"".join(map(record, bodies))
    for size in (1, 7, 100, len(archive)):
        parts = (archive[k : k + size] for k in range(0, len(archive), size))
        assert [r[-1] for r in warc.parse_records(parts)] == bodies
    for broken in (archive[:-9], archive[:20], b"no" + archive):
        with pytest.raises(ValueError):
            list(warc.parse_records([broken]))
