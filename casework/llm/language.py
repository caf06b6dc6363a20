"""Language identification by unigram models over the pieces of a public vocabulary.

Every language has a probability for each piece. A word can be cut into
pieces in many ways; its probability is the sum over all of them, by the forward
algorithm, so no single segmentation decides. Words are independent,
so a text's score is the sum over its words and each distinct word is scored once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.common import CHUNK_ROWS, WordValues, fold, give_back_memory, map_chunks, split_words, sums

UNKNOWN = "und"
VOCABULARY = "piece_bpe_32k.model"
#: Letters in the longest word that a model learns from; all words are scored whole.
LEARNED_LETTERS = 40
#: Letters after which the forward probabilities of a word are scaled up again, so that long words don't underflow.
SCALE_EVERY = 16
#: Letters of words scored at once.
BLOCK_LETTERS = 200_000
#: Probability of a letter that a language has no piece for.
FLOOR = 1e-7
START = "▁"  # the vocabulary's mark for the start of a word

_LETTERS = re.compile(r"[^\W\d_]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def letters_of(word: bytes) -> list[str]:
    """The letter runs of a word in lower case, each with the start mark. Signs like ² and ½ are no letters."""
    text = word.decode("utf-8", "replace").lower()
    if not text.isalpha():
        text = " ".join(run if run.isalpha() else "".join(c if c.isalpha() else " " for c in run) for run in _LETTERS.findall(text))
    return [START + run for run in text.split()]


class PieceTable:
    """Finds the vocabulary's pieces in many words at once."""

    def __init__(self, pieces: list[str]):
        self.pieces = sorted({p.lower() for p in pieces if (p.lower().removeprefix(START) or "a").isalpha()})
        self._longest = max(map(len, self.pieces), default=1)
        hashes = np.zeros(len(self.pieces), np.uint64)
        for length, at in _by_length(self.pieces).items():
            codes = _codes([self.pieces[k] for k in at], length)
            own = hashes[at]
            for column in codes.T:
                own = _extended(own, column)
            hashes[at] = own
        order = np.argsort(hashes)
        self._hashes, self._numbers = np.append(hashes[order], _NO_HASH), np.append(order, -1)
        self._likely = np.zeros(1 << 20, bool)  # most spellings that are no piece show here already
        self._likely[hashes >> _LIKELY] = True

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash; -1 for none."""
        out = np.full(len(hashes), -1, np.int32)
        likely = np.flatnonzero(self._likely[hashes >> _LIKELY])
        own = hashes[likely]
        at = np.searchsorted(self._hashes[:-1], own)
        out[likely] = np.where(self._hashes[at] == own, self._numbers[at], -1)
        return out

    def lattice(self, words: list[str]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
        """For words of one length: (start, end) and the piece found there in each word, by start."""
        codes = _codes(words, len(words[0])).T.copy()
        length, found, hashes = len(codes), [], np.zeros(codes.shape, np.uint64)
        for k in range(min(length, self._longest)):  # all pieces of k + 1 letters at once
            hashes = _extended(hashes[: length - k], codes[k:])
            found.append(self._find(hashes.ravel()).reshape(hashes.shape))
        present = [(f >= 0).any(axis=1).tolist() for f in found]
        for i in range(length):
            for k in range(min(length - i, len(found))):
                if k == 0 or present[k][i]:
                    yield (i, i + k + 1), found[k][i]


_NO_HASH, _LIKELY = np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(44)


def _extended(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of spellings that go on with one more character."""
    out = (hashes ^ codes) * _BASE
    return out ^ (out >> np.uint64(29))


def _codes(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(-1, length).astype(np.uint64)


def _forward(lattice: dict, chances: np.ndarray, length: int, rows: int) -> np.ndarray:
    """Probability of every prefix of every word in every language; ``chances`` has a last row for no piece."""
    total = np.zeros((length + 1, rows, chances.shape[1]))
    total[0] = 1.0
    for (i, j), found in lattice.items():
        p = chances[found]
        if j == i + 1:
            p = np.maximum(p, FLOOR)
        total[j] += total[i] * p
    return total


def _log_chances(lattice: Iterator, chances: np.ndarray, rows: int) -> np.ndarray:
    """Log probability of every word in every language, as _forward gives it, for words of any length and in bounded memory."""
    ahead, logs, at = {0: np.ones((rows, chances.shape[1]))}, np.zeros((rows, chances.shape[1])), 0
    for (i, j), found in lattice:
        if i > at:
            del ahead[at]
            at = i
            if i % SCALE_EVERY == 0:
                scale = ahead[i]
                logs += np.log(scale)
                ahead = {k: v / scale for k, v in ahead.items()}
        p = chances[found]
        if j == i + 1:
            p = np.maximum(p, FLOOR)
        ahead[j] = ahead.get(j, 0.0) + ahead[i] * p
    return logs + np.log(ahead[max(ahead)])


def _by_length(words: list[str]) -> dict[int, np.ndarray]:
    lengths = np.array([len(w) for w in words], np.int64)
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


def train(table: PieceTable, words: list[str], counts: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Piece probabilities (pieces + 1, languages) from word counts per language, by expectation maximisation.

    Starts from equal probabilities, so the first round favours few, long pieces.
    """
    n, languages = len(table.pieces), counts.shape[1]
    chances = np.vstack([np.full((n, languages), 1.0 / max(1, n)), np.zeros((1, languages))])
    groups = [(length, at, dict(table.lattice([words[k] for k in at]))) for length, at in _by_length(words).items()]
    for _ in range(rounds):
        expected = np.full((n + 1, languages), 0.01)
        for length, at, lattice in groups:
            ahead = _forward(lattice, chances, length, len(at))
            behind = np.zeros_like(ahead)
            behind[length] = 1.0
            share = counts[at] / ahead[length]
            for (i, j), found in reversed(lattice.items()):
                p = chances[found]
                if j == i + 1:
                    p = np.maximum(p, FLOOR)
                behind[i] += p * behind[j]
                np.add.at(expected, found, share * ahead[i] * p * behind[j])
        expected[n] = 0.0
        chances = expected / expected.sum(axis=0)
    return chances


class LanguageModel:
    def __init__(self, table: PieceTable, languages: list[str], chances: np.ndarray):
        self.languages, self._table, self._chances = languages, table, chances

    def describe(self, words: list[bytes]) -> np.ndarray:
        """Log probability of each word in each language, and the number of its letter runs."""
        runs, owner = [], []
        for k, word in enumerate(words):
            for run in letters_of(word):
                runs.append(run)
                owner.append(k)
        out = np.zeros((len(words), len(self.languages) + 1))
        owner = np.array(owner, np.int64)
        for length, at in _by_length(runs).items() if runs else ():
            for part in np.array_split(at, min(len(at), len(at) * length // BLOCK_LETTERS + 1)):
                logs = _log_chances(self._table.lattice([runs[k] for k in part]), self._chances, len(part))
                np.add.at(out, owner[part], np.hstack([logs, np.ones((len(part), 1))]))
        return out


def fit(spark: SparkSession, documents: DataFrame, pieces: list[str], sample_documents: int = 400, usable: Column | None = None) -> LanguageModel:
    """A model of every language in ``lang``, from about ``sample_documents`` documents of each (all, if there are fewer).

    The sample is drawn by a hash of the id, so it is the same on every run. ``usable`` limits the rows to learn from.
    Rows with a null text, language or id are not used, nor words of more than LEARNED_LETTERS letters.
    """
    rows = documents.where("lang IS NOT NULL AND text IS NOT NULL AND doc_id IS NOT NULL")
    rows = (rows if usable is None else rows.where(usable)).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        table = PieceTable(pieces)
        return LanguageModel(table, [], np.zeros((len(table.pieces) + 1, 0)))
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1 << 30)) / float(1 << 30)
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_documents / n))])
    words = F.explode(F.split(F.lower("text"), "[^\\p{L}]+"))
    counted = rows.where(draw < shares[F.col("lang")]).select("lang", words.alias("word")).where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n"))
    languages = sorted(sizes)
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for lang, word, n in counted.toPandas().sort_values(["word", "lang"]).itertuples(index=False):
        for run in letters_of(word.encode()) if len(word) <= LEARNED_LETTERS else ():
            counts[run][languages.index(lang)] += n
    table, known = PieceTable(pieces), list(counts)
    chances = train(table, known, np.array([counts[w] for w in known]).reshape(-1, len(languages)))
    return LanguageModel(table, languages, chances)


def _judge(model: LanguageModel) -> Callable[[list[bytes | None]], tuple[np.ndarray, np.ndarray]]:
    """A function from texts to the number of each text's language (-1 for none) and its probability."""
    values = WordValues(model.describe)

    def judge(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        words, bounds = split_words(texts)
        totals = sums(values(words), bounds)
        logs, known = totals[:, :-1], totals[:, -1] > 0.5
        if logs.shape[1] == 0:
            return np.full(len(logs), -1), np.zeros(len(logs))
        chance = 1.0 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
        return np.where(known, logs.argmax(axis=1), -1), np.where(known, chance, 0.0)

    return judge


def identify(spark: SparkSession, documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language and its probability among those learned.

    ``und`` with score 0 for a null text, one without letters, or a model without languages. Equal scores go to the
    first language by name. Repeated rows are scored alike. No documents give no rows.
    """
    shared = spark.sparkContext.broadcast(model)

    def make():
        judge, languages = _judge(shared.value), [*shared.value.languages, UNKNOWN]

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            best, score = judge(batch.column("text").to_pylist())
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([languages[b] for b in best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

        return work

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return map_chunks(rows, make, "doc_id long, lang_pred string, score double")


def read_pieces(path: str) -> list[str]:
    """The pieces of a sentencepiece vocabulary file, which the calling process reads."""
    import sentencepiece

    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    return [processor.id_to_piece(i) for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_byte(i) or processor.is_unknown(i))]


def training_rows() -> Column:
    """All rows but one quarter, held out by the checksum of the id."""
    return fold("doc_id", 4) != 2


def drop_unidentified(spark: SparkSession, documents: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """``documents`` without those in no learned language, or in none with a probability of ``least_score``; all columns stay.

    Every row is judged by its own text, whatever its id, and stays where it is.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def clear(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        judge = _judge(shared.value)
        for texts in batches:
            parts = [judge(texts.slice(at, CHUNK_ROWS).to_pylist()) for at in range(0, len(texts), CHUNK_ROWS)]
            yield pa.array([bool(b >= 0 and s >= least_score) for best, score in parts for b, s in zip(best, score)], pa.bool_())
            give_back_memory()
        del judge
        give_back_memory()

    return documents.where(clear(F.col("text").cast("binary")))
