"""Text rules for product codes and free text.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed at both ends of a value: the Unicode White_Space set
# (U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000) plus the separators U+001C..U+001F.
STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A word character for boundary tests: a Unicode letter, a Unicode number or '_'.
_WORD = r"[\p{L}\p{N}_]"
# A word boundary: exactly one neighbour is a word character.
WORD_BOUNDARY = rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))"


def strip(col: Column) -> Column:
    """Trim white space and U+001C..U+001F from both ends."""
    return F.btrim(col, F.lit(STRIP_CHARS))


def clean(col: Column) -> Column:
    """Lower-case, then keep only a-z and 0-9; null becomes ''."""
    return F.regexp_replace(F.lower(F.coalesce(col, F.lit(""))), "[^a-z0-9]", "")


def letters_only(col: Column) -> Column:
    """Non-empty and every character a Unicode letter."""
    return col.rlike(r"\A\p{L}+\z")


def count_char(col: Column, ch: str) -> Column:
    """Number of occurrences of one character."""
    return F.length(col) - F.length(F.replace(col, F.lit(ch), F.lit("")))


def quote_regex(col: Column) -> Column:
    """Regex that matches the column's text literally (``\\Q..\\E`` quoting)."""
    return F.concat(
        F.lit(r"\Q"), F.replace(col, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")
    )


def contains_word(text: Column, word: Column) -> Column:
    """``word`` occurs in ``text`` with a word boundary before and after it.

    The cheap ``contains`` test runs first, so the per-row pattern is only
    compiled for rows that hold the word at all.
    """
    pattern = F.concat(F.lit(WORD_BOUNDARY), quote_regex(word), F.lit(WORD_BOUNDARY))
    return F.coalesce(text.contains(word) & F.regexp_like(text, pattern), F.lit(False))


def split_first(col: Column, n: int) -> Column:
    """Split at the first ``n - 1`` tabs; the last part keeps later tabs."""
    return F.split(col, "\t", n)


def part(parts: Column, i: int) -> Column:
    """1-based element of a split, null when absent."""
    return F.try_element_at(parts, F.lit(i))
