"""Column expressions for case-folded substring search.

Search lower-cases both sides with Spark's ``lower`` (full Unicode rules, the
same as Python's ``str.lower``) and tests plain substring containment, so
``%``, ``_`` and ``.*`` are literal characters.

Matching many terms against many names uses character n-grams: a name that
contains a term contains every n-gram of the term, so joining on one n-gram
of the term yields a superset of the true matches, which ``contains`` then
checks exactly.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Longest n-gram used as a join key; terms shorter than this use their own
# length.
GRAM = 3


def fold(text: Column) -> Column:
    """Lower-case by full Unicode rules, with no trimming or normalization."""
    return F.lower(text)


def contains_folded(text_folded: Column, term_folded: Column) -> Column:
    """Literal substring test on already folded text."""
    return F.contains(text_folded, term_folded)


def char_ngrams(text: Column, n: int) -> Column:
    """All substrings of ``n`` characters, in order; empty when too short."""
    starts = F.sequence(F.lit(1), F.length(text) - n + 1)
    return F.when(F.length(text) >= n,
                  F.transform(starts, lambda i: F.substring(text, i, F.lit(n))))\
        .otherwise(F.array().cast("array<string>"))


def name_grams(text: Column) -> Column:
    """Distinct 1-, 2- and 3-grams of a folded name: every possible key a term
    can be joined on."""
    return F.array_distinct(F.concat(*[char_ngrams(text, n) for n in range(1, GRAM + 1)]))


def term_grams(term: Column) -> Column:
    """Distinct candidate keys of a folded term: the term itself when shorter
    than :data:`GRAM`, else its distinct :data:`GRAM`-grams."""
    return F.when(F.length(term) < GRAM, F.array(term))\
        .otherwise(F.array_distinct(char_ngrams(term, GRAM)))


@F.pandas_udf(StringType())
def compose(text: pd.Series) -> pd.Series:
    """Text in canonical composition (NFC), which Spark has no function for. Apply it to distinct values."""
    return text.map(lambda value: unicodedata.normalize("NFC", value), na_action="ignore")


def normalize_term(text: Column) -> Column:
    """A search term without what typing leaves to chance: composed, lower-cased, ``ё`` as ``е``, with single
    spaces between words and none around them. White space is what Unicode takes for it."""
    folded = F.regexp_replace(fold(compose(text)), "ё", "е")
    return F.btrim(F.regexp_replace(folded, r"(?U)\s+", " "), F.lit(" "))
