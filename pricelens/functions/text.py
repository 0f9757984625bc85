"""Text helpers: Unicode trimming, the ASCII word boundary and term patterns."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space: the White_Space property (tab, line breaks, space,
# no-break space, the U+2000 spaces, ideographic space, ...), the ASCII
# separators U+001C-U+001F and the byte-order mark.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000\ufeff")

# Letters that are an ASCII letter with accents, and the ASCII letters.
_ACCENTED = {chr(c): base for c in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00), 0x212A, 0x212B)
             if (base := unicodedata.normalize("NFD", chr(c))[0]).isascii()}
_COMBINING = "".join(map(chr, range(0x300, 0x370)))

# A word boundary lies between an ASCII letter, digit or underscore and
# anything else (or either end of the text). Java's \b is Unicode-aware,
# so the boundary is spelled out with lookarounds.
_W = "[A-Za-z0-9_]"
ASCII_BOUNDARY = f"(?:(?<={_W})(?!{_W})|(?<!{_W})(?={_W}))"

# Case-insensitive matching with Unicode case folding.
_FLAGS = "(?iu)"


def unicode_trim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    ``trim`` with a character set strips any of those characters from both
    ends without a regular expression.
    """
    return F.trim(_as_col(col), F.lit(WHITE_SPACE))


def fold_accents(col: Column | str) -> Column:
    """Latin letters without their accents, whether these are part of the letter or follow it."""
    return F.translate(_as_col(col), "".join(_ACCENTED) + _COMBINING, "".join(_ACCENTED.values()))


def blank_to_null(col: Column | str) -> Column:
    """NULL when the text is empty after trimming, else the text unchanged."""
    c = _as_col(col)
    return F.when(unicode_trim(c) == "", F.lit(None)).otherwise(c)


def first_non_empty(*cols: Column | str) -> Column:
    """The first argument that is neither NULL nor blank."""
    return F.coalesce(*[blank_to_null(c) for c in cols])


def term_regex(term: str, literal: bool = False) -> str:
    """Regex for one rule term. '+' means one or more of the character before
    it unless ``literal``; every other character matches itself."""
    if literal:
        return re.escape(term)
    return "".join("+" if ch == "+" else re.escape(ch) for ch in term)


def terms_pattern(terms: Iterable[str], bounded: bool = False, literal: bool = False,
                  at_start: bool = False) -> str | None:
    """One alternation over ``terms``; None when the list is empty."""
    parts = [term_regex(t, literal) for t in terms if t]
    if not parts:
        return None
    body = "(?:" + "|".join(parts) + ")"
    if bounded:
        body = ASCII_BOUNDARY + body + ASCII_BOUNDARY
    if at_start:
        body = "^" + body + ASCII_BOUNDARY
    return _FLAGS + body


def matches_any(col: Column | str, terms: Iterable[str], bounded: bool = False,
                literal: bool = False, at_start: bool = False) -> Column:
    """True when ``col`` contains one of the terms (regex semantics above)."""
    pattern = terms_pattern(terms, bounded=bounded, literal=literal, at_start=at_start)
    c = _as_col(col)
    if pattern is None:
        return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return c.rlike(pattern)


def contains_any(col: Column | str, terms: Iterable[str]) -> Column:
    """True when ``col`` contains one of the terms as a plain substring."""
    c = _as_col(col)
    result = None
    for t in terms:
        test = c.contains(F.lit(t))
        result = test if result is None else (result | test)
    if result is None:
        return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(F.lit(False))
    return result


def contains_word(col: Column | str, word: str) -> Column:
    """True when ``word`` occurs between ASCII word boundaries, as plain text."""
    return _as_col(col).rlike(_FLAGS + ASCII_BOUNDARY + re.escape(word) + ASCII_BOUNDARY)


def _as_col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
