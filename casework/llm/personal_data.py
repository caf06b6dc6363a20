"""Find and mask personal data, also where it is disguised.

Detectors look for e-mail and network addresses, payment cards and phone
numbers. People disguise these with look-alike letters, spelled digits or
"name (at) host (dot) org". Such text is first rewritten to its plain form
while every new character keeps the place it came from; what the detectors
find there is mapped back to the original text.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.common import CHUNK_ROWS, give_back_memory, map_chunks
from casework.llm.spans import Span, Within, digest, listed, masked

KINDS = ("email", "ip", "card", "phone")

EMAIL_NAME = string.ascii_letters + string.digits + "._%+-"
EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

DIGIT_WORDS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_DIGIT = "|".join(DIGIT_WORDS)
#: Blanks before a bracket, tried from the first one only.
_BLANKS = r"(?:(?<!\x20)\x20+)?"
_OPEN, _CLOSE = r"[\[({<]\x20*", r"\x20*[\])}>]"

#: Letters of other scripts that look like Latin ones: Cyrillic, Greek, Armenian, Cherokee, phonetic letters and small capitals.
LOOKALIKES = {
    letter: plain
    for letters, latin in (
        ("АВЕЅІЈКМНОРСТУХԌԚԜҮѴӀ", "ABESIJKMHOPCTYXGQWYVI"),
        ("аеѕіјорсухԁһԛԝѵӏкмтпгвьүғ", "aesijopcyxdhqwvlkmtnrbbyf"),
        ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX"),
        ("αβγεηικνορτυχωϲϳσμ", "abyenikvoptuxwcjou"),
        ("ՕՏՍԼօոսհզցյ", "OSULonuhqgj"),
        ("ᎪᏴᏟᎠᎬᏀᎻᎥᎫᏦᏞᎷᏢᏒᏚᎢᏙᎳᏃᎩ", "ABCDEGHiJKLMPRSTVWZY"),
        ("ɡɑɩʋʙᴄᴅᴇꜰɢʜɪᴊᴋʟᴍɴᴏᴘʀꜱᴛᴜᴠᴡʏᴢᴀ", "gaivbcdefghijklmnoprstuvwyza"),
    )
    for letter, plain in zip(letters, latin, strict=True)
}
#: Characters that show nothing.
INVISIBLE = "­​‌‍⁠﻿"

#: Disguises that make a text worth rewriting. Any that a rewrite below needs is among them.
DISGUISES = (
    re.compile(rf"{_OPEN}(?ai:at|dot|@|\.){_CLOSE}"),
    re.compile(r"\x20[dD][oO][tT]\x20"),
    re.compile(rf"(?<![A-Za-z])(?:(?ai:{_DIGIT})[\x20.-]+(?:(?ai:{_DIGIT})(?![A-Za-z])|[0-9])|[0-9][\x20.-]+(?ai:{_DIGIT})(?![A-Za-z]))"),
)
#: Characters beyond Latin letters and their accents.
FOREIGN = re.compile("[­ɐ-￿\U00010000-\U0010ffff]")

_HOST = r"[A-Za-z0-9-]+"
REWRITES = re.compile(
    rf"(?P<at>{_BLANKS}{_OPEN}(?ai:at|@){_CLOSE}\x20*|\x20(?ai:at)\x20(?={_HOST}(?:\x20(?ai:dot)\x20|\x20*{_OPEN}(?ai:dot|\.){_CLOSE})))"
    rf"|(?P<dot>{_BLANKS}{_OPEN}(?ai:dot|\.){_CLOSE}\x20*|(?<=[A-Za-z0-9])\x20(?ai:dot)\x20(?=[A-Za-z0-9]))"
    rf"|(?P<plus>(?<![A-Za-z])(?ai:plus)\x20+(?=[0-9]|(?ai:{_DIGIT})(?![A-Za-z])))"
    rf"|(?P<digit>(?<![A-Za-z])(?ai:{_DIGIT})(?![A-Za-z]))"
)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> list[Span]:
    """A name, an @ and a host. Names are read backwards from the @, so long unbroken strings are read once."""
    found, at = [], 0
    while m := EMAIL_HOST.search(text, at):
        start = at + len(text[at : m.start()].rstrip(EMAIL_NAME))
        if start < m.start():
            found.append(Span("email", start, m.end()))
            at = m.end()
        else:
            at = m.start() + 1
    return found


def detect(text: str) -> list[Span]:
    """Personal data written plainly, leftmost and non-overlapping within each kind; a match that fails its check is dropped."""
    found = _emails(text)
    found += [Span("ip", *m.span()) for m in ADDRESS.finditer(text) if all(int(p.lstrip("0")[:4] or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return found


@cache
def _plain_character(character: str) -> str:
    """The Latin letters, digits or marks that a character stands for; itself if none."""
    if character in INVISIBLE:
        return ""
    if character in LOOKALIKES:
        return LOOKALIKES[character]
    plain = unicodedata.normalize("NFKC", character)
    return plain if plain.isascii() else character


def rewrite(text: str, places: list[int]) -> tuple[str, list[int]]:
    """Undo word disguises. ``places[i]`` is where character i came from, with one more entry for the end."""
    out, origin, at = [], [], 0
    for m in REWRITES.finditer(text):
        new = {"at": "@", "dot": ".", "plus": "+", "digit": DIGIT_WORDS.get(m[0].lower(), "")}[m.lastgroup]
        out += [text[at : m.start()], new]
        origin += [*places[at : m.start()], places[m.start()]]
        at = m.end()
    return "".join([*out, text[at:]]), origin + places[at:]


def detect_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Personal data that shows only once disguises are undone, as spans of the original text.

    A plain span may hold only the tail of a disguised one, so only what a plain span of its kind holds whole is left out.
    """
    foreign = not text.isascii() and FOREIGN.search(text)
    if not foreign and not any(p.search(text) for p in DISGUISES):
        return []
    clear, places = text, list(range(len(text) + 1))
    if foreign:
        parts = [_plain_character(c) if c > "ɏ" or c == "­" else c for c in text]
        clear, places = "".join(parts), [i for i, p in enumerate(parts) for _ in p] + [len(text)]
    clear, places = rewrite(clear, places)
    found, known = [], {k: Within([s for s in plain if s.kind == k]) for k in KINDS}
    for kind, start, end in detect(clear):
        source = Span(kind, places[start], _end(text, places, end))
        if not known[kind](source.start, source.end):
            found.append(source)
    return found


def _end(text: str, places: list[int], end: int) -> int:
    """Where the source of the character before ``end`` ends: a spelled digit spans its whole word."""
    last = places[end - 1]
    word = re.compile(rf"(?ai:{_DIGIT})(?![A-Za-z])").match(text, last)
    return word.end() if word else last + 1


def scan_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document: counts and digest of plainly written data, and all spans with the disguised ones.

    Null and empty texts have no spans (empty string, and its digest). Repeated rows are
    scanned alike; a null id is kept. Overlapping findings of different kinds are all listed.
    """
    names = ["doc_id", *[f"n_{k}" for k in KINDS], "n_disguised", "base_sha256", "spans"]

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in batch.column("text").to_pylist():
                plain = detect(text) if text else []
                hidden = detect_disguised(text, plain) if text else []
                count = [sum(s.kind == kind for s in plain) for kind in KINDS]
                rows.append((*count, len(hidden), digest(listed(plain, KINDS)), listed(plain + hidden, KINDS)))
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64()] * 5 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names)

        return work

    schema = ", ".join([f"{n} long" for n in names[:-2]] + [f"{n} string" for n in names[-2:]])
    return map_chunks(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make, schema)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, as in ``<EMAIL>``; all other columns stay.

    Where ``n_chars`` exists it follows the new text. Null texts stay null.
    """

    def clean(texts: pa.Array) -> pa.Array:
        return pa.array([masked(t, (p := detect(t)) + detect_disguised(t, p)) if t else t for t in texts.to_pylist()], pa.string())

    @F.arrow_udf("string")
    def cleaned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([clean(texts.slice(at, CHUNK_ROWS)) for at in range(0, max(1, len(texts)), CHUNK_ROWS)])
            give_back_memory()

    out = documents.withColumn("text", cleaned(F.col("text")))
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out
