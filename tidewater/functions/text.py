"""Text patterns shared by the hashtag, term and sentiment operators.

All classes are explicit Unicode properties, so accented letters and non-Latin scripts behave
the same on every engine, and nothing depends on a locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag: '#' followed by one or more Unicode letters, decimal digits or underscores.
HASHTAG = r"#[\p{L}\p{Nd}_]+"
# Unicode punctuation and symbol characters.
PUNCT_OR_SYMBOL = r"[\p{P}\p{S}]"
# Decimal digits in any script.
DIGITS = r"\p{Nd}"
# A run of Unicode white space.
WHITESPACE_RUN = r"(?U)\s+"
# Leading or trailing punctuation of a token.
EDGE_PUNCT = r"^\p{P}+|\p{P}+$"
# Link fragments left over after punctuation removal.
LINK_WORDS = ("https", "tco", "com")


def extract_hashtags(text: Column) -> Column:
    """Every hashtag in order, repeats kept, including the '#'; empty array for null text."""
    return F.regexp_extract_all(text, F.lit(HASHTAG), 0)


def tokens(text: Column) -> Column:
    """Split on runs of white space, dropping the empty tokens produced by edge spaces."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda t: t != F.lit(""))


def strip_edge_punct(token: Column) -> Column:
    return F.regexp_replace(token, EDGE_PUNCT, "")


def delete_pattern(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, pattern, "")


def squeeze_spaces(text: Column) -> Column:
    """Collapse white-space runs to one space and trim."""
    return F.trim(F.regexp_replace(text, WHITESPACE_RUN, " "))


def normalize_quotes(text: Column) -> Column:
    """Curly double quotes U+201C and U+201D to a straight double quote."""
    return F.translate(text, "“”", '""')
