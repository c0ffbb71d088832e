"""Text column expressions: words, lines and UTF-8 checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words, as Python's str.split() sees them: tab, line
# feed, vertical tab, form feed, carriage return, U+001C to U+001F, U+0085 and
# every Unicode separator (categories Zs, Zl, Zp). A word is a run of anything else.
WORD_PATTERN = r"[^\t-\r\x1c-\x1f\x85\p{Z}]+"

# Line breaks: CRLF, CR or LF.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def words(text: Column) -> Column:
    """Array of the words of a text, case and punctuation kept; empty for NULL or blank text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), F.array().cast("array<string>"))


def run_ends(items: Column) -> Column:
    """Positions, from 1, of the last item of each run of equal items in an array; none for an empty array."""
    return F.filter(F.sequence(F.lit(1), F.size(items)), lambda i: ~F.get(items, i - 1).eqNullSafe(F.get(items, i)))


def lines(text: Column) -> Column:
    """Array of the lines of a text, without their breaks.

    The empty piece after a final line break is dropped, so an empty text has
    no lines and a text holding only a break has one empty line.
    """
    pieces = F.split(text, LINE_BREAK_PATTERN, -1)
    return F.when(
        F.element_at(pieces, -1) == F.lit(""),
        F.slice(pieces, F.lit(1), F.size(pieces) - F.lit(1)),
    ).otherwise(pieces)


def is_utf8(content: Column) -> Column:
    """True when binary content is a valid UTF-8 byte sequence (empty content is valid)."""
    return F.is_valid_utf8(content.cast("string"))
