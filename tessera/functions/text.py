"""Text cleaning and tokenizing expressions."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed.
ASCII_SPACE_CLASS = r"[ \t\n\r\x0B\f]"
# Runs of ASCII letters, digits and underscore: the token pattern of the matcher.
WORD_RUN = r"[a-z0-9_]+"


def ascii_lower(col: Column) -> Column:
    """Lower-case the ASCII letters only; every other character is kept."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def clean_line(col: Column) -> Column:
    """Lower-case, strip ASCII white space at both ends, then delete every
    character other than a-z, 0-9 and ASCII white space.

    Stripping comes first, so punctuation at an end can leave white space
    behind ('a !' gives 'a '), and inner tabs survive.
    """
    stripped = F.regexp_replace(
        F.lower(col), rf"^{ASCII_SPACE_CLASS}+|{ASCII_SPACE_CLASS}+\z", ""
    )
    return F.regexp_replace(stripped, r"[^a-z0-9 \t\n\r\x0B\f]", "")


def line_words(clean: Column) -> Column:
    """Split a cleaned line on single spaces, dropping empty pieces."""
    return F.filter(F.split(clean, " ", -1), lambda w: w != F.lit(""))


def word_tokens(col: Column, pattern: str = WORD_RUN) -> Column:
    """Lower-case ASCII letters and return the maximal runs matching ``pattern``
    in order, repeats kept. Any other character separates tokens."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(col, F.lit(""))), F.lit(pattern), 0)
