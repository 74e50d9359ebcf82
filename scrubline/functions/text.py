"""Text column functions: trimming, name splitting and date rendering.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubline.functions.columns import ColumnOrName, col

# Unicode white space at either end of a text (Java's \s with UNICODE_CHARACTER_CLASS).
_EDGE_WHITESPACE = r"(?U)\A\s+|\s+\z"
# A word: a maximal run of characters that are not Unicode white space.
_WORD = r"(?U)\S+"


def strip_text(c: ColumnOrName) -> Column:
    """Remove white space at both ends, Unicode white space, tabs and line breaks included.

    ``F.trim`` removes only the space character, so a regular expression does the work.
    Inner spaces, case and accents are unchanged; null stays null.
    """
    return F.regexp_replace(col(c), _EDGE_WHITESPACE, "")


def split_first_rest(c: ColumnOrName) -> tuple[Column, Column]:
    """Split at the first space (U+0020): the text before it, and all text after it.

    A text without a space gives the whole text and a null rest; null gives null for both.
    """
    c = col(c)
    pos = F.instr(c, " ")
    first = F.substring_index(c, " ", 1)
    rest = F.when(pos > 0, c.substr(pos + 1, F.length(c)))
    return first, rest


def split_field(c: ColumnOrName, n: int) -> Column:
    """Field ``n`` (1-based) of the text split on single spaces.

    A missing field is '', consecutive spaces give an empty field, text after
    the requested field is not included, and other white space is not a separator.
    """
    return F.split_part(col(c), F.lit(" "), F.lit(n))


def split_words(c: ColumnOrName) -> tuple[Column, Column]:
    """The first two words, words being maximal runs of non-white-space characters.

    A missing word is null; a null text gives null for both.
    """
    words = F.regexp_extract_all(col(c), F.lit(_WORD), 0)
    return F.get(words, 0), F.get(words, 1)


def format_day(c: ColumnOrName, pattern: str = "yyyy MM dd") -> Column:
    """Render a date with a datetime pattern; null stays null."""
    return F.date_format(col(c), pattern)
