"""Title-case expressions.

Spark's ``initcap`` only starts words after a space, so ``WINSTON-SALEM``
becomes ``Winston-salem``.  Both expressions here split the text into pieces
that each begin where a word may begin, upper-case the first character of each
piece and lower-case the rest, then join the pieces again.  The split is a
zero-width look-behind, so no character is lost or added.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters after which a new word starts: white space and these punctuation marks
# [ ] ( ) { } / | \ < > ! ? @ " ^ # $ & ~ _ , . : ; * % + -
# An apostrophe or a digit does not start a word.
WORD_DELIMITERS = r"""\s\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-"""
WORD_START_PATTERN = "(?<=[" + WORD_DELIMITERS + "])"

# Older rule: any character that is not a letter starts a new word.
NON_LETTER_START_PATTERN = r"(?<=\P{L})"


def _capitalise_pieces(col: Column, pattern: str) -> Column:
    pieces = F.split(col, pattern)
    cased = F.transform(
        pieces,
        lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
    )
    return F.array_join(cased, "")


def title_case_words(col: Column | str) -> Column:
    """Upper-case a letter that starts a word, lower-case every other letter.

    ``O'DELL`` → ``O'dell``, ``71ST ST`` → ``71st St``, ``ASHBY-MORROW`` → ``Ashby-Morrow``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), _capitalise_pieces(c, WORD_START_PATTERN))


def title_case_letters(col: Column | str) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case the rest.

    ``O'DELL`` → ``O'Dell``, ``93RD`` → ``93Rd``, ``J.R. PARK`` → ``J.R. Park``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), _capitalise_pieces(c, NON_LETTER_START_PATTERN))


def _title_case_sql(expr: str, starts_after: str) -> str:
    """DuckDB SQL for the same rule, character by character (used as reference SQL in checks)."""
    ch = f"substring({expr}, i, 1)"
    prev = f"substring({expr}, i - 1, 1)"
    return (
        f"CASE WHEN {expr} IS NULL THEN NULL ELSE array_to_string(list_transform(range(1, length({expr}) + 1), "
        f"lambda i: CASE WHEN i = 1 OR {starts_after.replace('PREV', prev)} THEN upper({ch}) ELSE lower({ch}) END), '') END"
    )


def title_case_words_sql(expr: str) -> str:
    return _title_case_sql(expr, "regexp_matches(PREV, '[" + WORD_DELIMITERS + "]')")


def title_case_letters_sql(expr: str) -> str:
    return _title_case_sql(expr, "NOT regexp_matches(PREV, '\\p{L}')")
