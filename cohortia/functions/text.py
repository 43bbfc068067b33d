"""Text helpers shared by the feature and vectoriser jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The English stop-word set of the standard analyser (33 words), dropped from every token list.
STOP_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "but", "by", "for", "if", "in", "into", "is", "it",
    "no", "not", "of", "on", "or", "such", "that", "the", "their", "then", "there", "these",
    "they", "this", "to", "was", "will", "with",
)

# A token is a maximal run of Unicode letters or decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"

MAX_TOKEN_LENGTH = 255


def tokens(text: Column, stop_words=STOP_WORDS, max_length: int = MAX_TOKEN_LENGTH) -> Column:
    """Ordered tokens of ``text``: lower-cased letter/digit runs without stop words or overlong runs.

    A null text gives an empty list.
    """
    raw = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    stops = list(stop_words)
    return F.filter(raw, lambda t: (F.length(t) <= max_length) & ~t.isin(stops))


def keyword_field_count(keywords: Column) -> Column:
    """Fields of a space-separated keyword string, splitting like Java's ``String.split(" ")``.

    Trailing spaces are dropped first; ``''`` counts one field, a string of only spaces or null
    counts none, and a double space adds an empty field.
    """
    trimmed = F.rtrim(keywords)
    return (
        F.when(keywords.isNull(), F.lit(0))
        .when(keywords == "", F.lit(1))
        .when(trimmed == "", F.lit(0))
        .otherwise(F.size(F.split(trimmed, " ", -1)))
        .cast("int")
    )
