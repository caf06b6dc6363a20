"""Pack tokenized documents into training sequences of a fixed length by concatenating and cutting.

All documents form one long line of tokens, cut every ``length`` tokens. The
first pass tokenizes, stores the ids and each document's place within its
partition; prefix sums over the partitions' totals then give every document its
place in the whole line, so the second pass cuts all documents independently.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from casework.llm.common import chunks_by_bytes, map_chunks, saved

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"
#: Marks that may end a word. The tokenizer never joins them with letters before them. An apostrophe can start a contraction.
CLOSING = string.punctuation.replace("'", "")
SEPARATOR = "\x01"
#: Scripts whose letters are looked up one by one, from A to the end of Latin Extended-B.
LATIN = range(0x41, 0x250)
#: Bytes of text handled at once inside a task. A word is tokenized once for all its uses there.
CHUNK_BYTES = 32_000_000


class WordEncoder:
    """Token ids of texts as bytes (unsigned 32-bit, little-endian), found once for each distinct word.

    Only for tokenizers that split at white space and drop it, split letters from marks, and ignore case: then a text's
    ids are those of its words in lower case, and closing marks can be encoded apart. A word of Latin letters alone is
    one unit to the tokenizer, so it goes straight to the tokenizer's model, in the spelling that this has for each letter.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer)
        (self._separator,) = self._ids(SEPARATOR)
        self._packed = [k.to_bytes(4, "little") for k in range(self._tokenizer.get_vocab_size())]
        letters = [c for c in map(chr, LATIN) if c.isalpha() and self._tokenizer.normalizer.normalize_str(c) == c]
        self._spelling = {ord(c): self._tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters}
        self._plain = f"^(?P<letters>[{''.join(letters)}]*)(?P<marks>[{re.escape(CLOSING)}]*)$"

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, words: pa.Array) -> pa.Array:
        """Ids of any words, in one call: a mark that none of them holds tells them apart."""
        texts = [w.decode("utf-8", "replace") for w in words.view(pa.binary()).to_pylist()]
        ids = self._ids(f" {SEPARATOR} ".join(["", *[t for t in texts if SEPARATOR not in t]]))
        apart = iter(np.split(ids, np.flatnonzero(ids == self._separator))[1:])
        return pa.array([(self._ids(t) if SEPARATOR in t else next(apart)[1:]).tobytes() for t in texts], pa.binary())

    def _encode_letters(self, words: pa.Array) -> pa.Array:
        packed, tokenize = self._packed, self._tokenizer.model.tokenize
        spelled = [w if w.isascii() else w.translate(self._spelling) for w in words.to_pylist()]
        return pa.array([b"".join([packed[t.id] for t in tokenize(w)]) for w in spelled], pa.binary())

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Ids of words, most of them joined from those of their letters and their closing marks."""
        parts = pc.extract_regex(words, self._plain)
        letters, marks = (pc.struct_field(parts, name).dictionary_encode() for name in ("letters", "marks"))
        ids = pc.binary_join_element_wise(
            self._encode_letters(letters.dictionary).take(letters.indices), self._encode(marks.dictionary).take(marks.indices), b""
        )
        others = ids.is_null()
        return pc.replace_with_mask(ids, others, self._encode(words.filter(others)))

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, b"").view(pa.string())))
        distinct = words.flatten().dictionary_encode()
        ids = self._encode_distinct(distinct.dictionary).take(distinct.indices)
        # The ids of a text's words lie side by side, so its own begin and end with them.
        _, bounds, data = ids.buffers()
        bounds = np.frombuffer(bounds, np.int32)[words.offsets.to_numpy()] if len(ids) else np.zeros(len(texts) + 1, np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds), data])


def tokenize(documents: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: ``ids`` as bytes with the end-of-document id, its partition, and the tokens before it there."""
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def make() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        encode, before = WordEncoder(tokenizer), 0

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            nonlocal before
            ids = pc.binary_join_element_wise(encode(batch.column("text")), end, b"")
            tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            starts = before + np.cumsum(tokens) - tokens
            before += int(tokens.sum())
            return pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("part"), pa.array(starts), pa.array(tokens), ids],
                ["doc_id", "part", "before", "doc_tokens", "ids"],
            )

        return work

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), spark_partition_id().alias("part"))
    schema = "doc_id long, part int, before long, doc_tokens long, ids binary"
    return map_chunks(rows, make, schema, lambda batch: chunks_by_bytes(batch, "text", CHUNK_BYTES))


def pack(spark: SparkSession, documents: DataFrame, vocabulary: str, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, each with its ids as bytes.

    Columns: doc_id, start (tokens of the document before the piece), length, doc_tokens, sequence_id, offset
    (of the piece in its sequence), ids. Sequences are full except the last, so padding is less than one sequence.
    A null or empty text is its end-of-document id alone. Repeated rows are packed each; no documents give no rows.
    ``vocabulary`` is the path of a tokenizer file that the calling process reads.
    """
    with open(vocabulary, encoding="utf-8") as file:
        tokenized = saved(spark, tokenize(documents, file.read()), "tokenized")
    # One row per partition of the first pass.
    totals = tokenized.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("part_start"))
    placed = tokenized.join(F.broadcast(starts), "part").withColumn("at", F.col("part_start") + F.col("before"))
    last = F.floor((F.col("at") + F.col("doc_tokens") - 1) / length).cast("long")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(F.floor(F.col("at") / length).cast("long"), last)))
    begins = F.greatest(F.col("at"), F.col("sequence_id") * length)
    ends = F.least(F.col("at") + F.col("doc_tokens"), (F.col("sequence_id") + 1) * length)
    return pieces.select(
        "doc_id", (begins - F.col("at")).alias("start"), (ends - begins).alias("length"), "doc_tokens", "sequence_id",
        (begins - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (4 * (begins - F.col("at")) + 1).cast("int"), (4 * (ends - begins)).cast("int")).alias("ids"),
    )


def sequences(pieces: DataFrame) -> DataFrame:
    """One row per sequence: its ids as bytes and its pieces' documents and offsets in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.aggregate(F.transform("parts", lambda p: p["ids"]), F.lit(b""), lambda a, b: F.concat(a, b)).alias("ids"),
        F.transform("parts", lambda p: F.struct(p["doc_id"], p["offset"], p["start"], p["length"])).alias("boundaries"),
    )
