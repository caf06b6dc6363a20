"""Find credentials in text: known formats, and strings that do not compress where a secret is expected.

Known formats are assignments to a password-like name, cloud access keys and
long hexadecimal strings. Other secrets have no format, but they are random:
given the surrounding text and a dictionary of common identifiers, zstandard
needs almost as many bytes for them as they have characters. Ordinary names
and paths, which repeat known parts, cost few.
"""

from __future__ import annotations

import re
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casework.llm.common import map_chunks
from casework.llm.spans import Covered, Span, digest, listed

KINDS = ("assign", "access", "hex", "novel")

ASSIGNMENT = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")

#: A possible secret of no known format: a long unbroken string.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=.~-])[A-Za-z0-9+/_=.~-]{16,}")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
#: What stands shortly before a secret.
SENSITIVE = re.compile(r"(?ai:auth|bearer|credential|private|passw|passphrase|secret|token|key|signature|cookie|session|login)")
CONTEXT_BEFORE, CONTEXT_AFTER = 64, 32
#: Between two lines of one secret: a line break, also quoted or escaped as in source code.
_BREAK = r"""(?:[\x20\t"'+,]*+\r?\n[\x20\t"'>#*]*+|\\)"""
NEXT_LINE = re.compile(_BREAK)
#: The short last line of a block, alone on its line.
LAST_LINE = re.compile(_BREAK + r"""([A-Za-z0-9+/_=-]{1,15})(?![A-Za-z0-9+/_=.~-])[\x20\t"',;]*+(?:\r?\n|\\|\Z)""")
WORD = re.compile("[A-Z]?[a-z]+|[^A-Za-z0-9]+")
#: Parts of names, paths and versions; what they leave of a string must hold most of a secret.
NAME_PART = re.compile("[A-Z]?[a-z]{3,}|[A-Z]{4,}|[^A-Za-z0-9]+|(?<![A-Za-z0-9])[a-z]{1,3}(?![A-Za-z0-9])")
LEAST_UNNAMED = 0.4
#: An identifier by its form, however random.
UUID = re.compile("(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")

#: Identifiers and words common in code and configuration, for the compressor to know beforehand.
IDENTIFIERS = """
abstract access account address admin alloc append application archive argument array assert async attribute authentication
authorization await backend bearer binary boolean branch buffer build bundle cache callback certificate channel charset class client
cluster column command commit component config connection console const constructor container content context controller convert
cookie counter create credential current database datetime debug decode default define delete dependency deploy description
destination development device dictionary directory disable document domain download element email enable encoding endpoint engine
environment error event example exception execute export extension factory false fetch field file filter float folder format forward
framework frontend function gateway generate global google graph group handler hash header height hidden history host html http https
identifier image implement import include index information initialize input insert install instance integer interface internal
invalid iterator javascript json kernel language length library license listener local location logger login manager mapping master
memory message metadata method middleware migration mobile model module monitor namespace network notification null number object
offset online operator option order output package page parameter parent parser password path pattern payload permission pipeline
platform plugin pointer policy port position prefix primary print private process product production profile project promise
property protocol provider proxy public python query queue random record redirect reference register release remote remove render
repository request require resource response result return rollback route runtime sample schedule schema scope script search secret
section secure select sequence server service session setting signature simple size socket source staging start state static status
storage stream string structure submit success suffix summary support switch symbol syntax system table target template terminal test
text thread timeout timestamp title token tools transaction transfer transform trigger true tuple type undefined unique update upload
user username utility validate value variable vendor version view virtual visible volume warning web widget width window worker www
com org net io dev abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789
"""
#: Least compressed bytes per character beyond what the context alone costs.
NOVELTY = 0.72


@cache
def _compressor() -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)


def novelty(candidate: str, before: str, after: str) -> float:
    """Compressed bytes that ``candidate`` adds to its surroundings, per character."""
    size = lambda text: len(_compressor().compress(text.encode("utf-8", "replace")))
    return (size(f"{before}{after}\n{candidate}") - size(f"{before}{after}\n")) / len(candidate)


def known_secrets(text: str) -> list[Span]:
    """Secrets of known formats, leftmost and non-overlapping within each kind."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [Span("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 6]
    found += [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    return found + [Span("hex", *m.span()) for m in LONG_HEX.finditer(text)]


def _words_before(text: str, start: int) -> str:
    """What stands before ``start``, blanks and line breaks in between left out."""
    while start and not (near := text[max(0, start - CONTEXT_BEFORE) : start]).rstrip():
        start -= len(near)
    start -= len(near) - len(near.rstrip()) if start else 0
    return text[max(0, start - CONTEXT_BEFORE) : start]


def novel_secrets(text: str, known: list[Span]) -> list[Span]:
    """Incompressible strings in a sensitive context that no known secret covers.

    A line that follows a secret's line is in the same context, so all lines of a key block are found.
    """
    found, covered, last = [], Covered(known), -1
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        follows = last >= 0 and NEXT_LINE.fullmatch(text, last, start)
        if not (LETTER.search(m[0]) and (follows or DIGIT.search(m[0]))):
            continue
        before = _words_before(text, start)
        if not (follows or SENSITIVE.search(before)):
            continue
        if not covered(start, end):
            if not follows and (UUID.fullmatch(m[0]) or len(NAME_PART.sub("", m[0])) < LEAST_UNNAMED * len(m[0])):
                continue
            if novelty(m[0], before, text[end : end + CONTEXT_AFTER]) < NOVELTY:
                continue
            found.append(Span("novel", start, end))
        last = end
        if follows and (tail := LAST_LINE.match(text, end)) and (text.startswith("-----END", tail.end()) or not WORD.fullmatch(tail[1])) and not covered(*tail.span(1)):
            found.append(Span("novel", *tail.span(1)))
    return found


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per document: counts of known formats, the digest of their spans, and all spans with the incompressible ones.

    Null and empty texts have no spans (empty string, and its digest). Repeated rows are
    scanned alike; a null id is kept. Overlapping findings of different kinds are all listed.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"]

    def make():
        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            rows = []
            for text in batch.column("text").to_pylist():
                known = known_secrets(text) if text else []
                novel = novel_secrets(text, known) if text else []
                count = [sum(s.kind == kind for s in known) for kind in KINDS[:3]]
                rows.append((*count, len(novel), digest(listed(known, KINDS)), listed(known + novel, KINDS)))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns, types)], names)

        return work

    schema = "doc_id long, n_assign long, n_access long, n_hex long, n_novel long, base_sha256 string, spans string"
    return map_chunks(documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), make, schema)
