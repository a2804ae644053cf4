"""Text helpers shared by the listing expressions.

Spark's ``trim`` removes only the space character and Java's ``\\s`` is ASCII
only, while listing text carries tabs, no-break spaces and other Unicode white
space. ``WS`` is the set of characters Python's ``str.isspace`` accepts, written
as a Java regex class, so stripping and white-space matching behave like the
text tools the listings were produced with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters for which Python's str.isspace is true).
WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# The same characters as a plain string, for trimming.
WS_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
            + "".join(chr(c) for c in range(0x2000, 0x200B))
            + "\u2028\u2029\u202f\u205f\u3000")

# Whole-field texts a CSV reader of the raw files treats as missing (the
# default NA strings of pandas' read_csv), case-sensitive.
NULL_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
               "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
               "nan", "null"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(col(c), F.lit(WS_CHARS))


def strip_chars(c: Column | str, chars: str) -> Column:
    """Remove leading and trailing runs of the given literal characters."""
    return F.btrim(col(c), F.lit(chars))


def is_blank(c: Column | str) -> Column:
    """True for text made only of white space (or empty)."""
    return strip(c) == ""


def null_token_to_null(c: Column | str) -> Column:
    """Null when the whole value is one of ``NULL_TOKENS``, else the value unchanged."""
    c = col(c)
    return F.when(c.isin(NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def nullif_empty(c: Column | str) -> Column:
    c = col(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)
