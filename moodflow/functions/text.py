"""Tokenising expressions.

A word is a maximal run of ASCII letters, digits and underscore in the lower-cased text (full
Unicode lower-casing first, so accents, apostrophes, ``#`` and emoji separate words while ``_`` and
digits do not). There is no stemming, negation or phrase matching.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[a-z0-9_]+"
# One or more characters that cannot be part of a word (the JVM's ASCII-only \W).
SEPARATOR_PATTERN = r"\W+"
TRAILING_SEPARATORS = r"\W+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """The words of ``text`` in order, repeats kept; NULL text has none."""
    return F.regexp_extract_all(F.lower(F.coalesce(_col(text), F.lit(""))), F.lit(WORD_PATTERN), 0)


def words_sql(text_col: str) -> str:
    """SQL text of :func:`words` for a column name."""
    name = "`" + text_col.replace("`", "``") + "`"
    return f"regexp_extract_all(lower(coalesce({name}, '')), '{WORD_PATTERN}', 0)"


def split_tokens(text: Column | str) -> Column:
    """Split lower-cased ``text`` at every run of non-word characters, the way a JVM string split does.

    A leading separator yields a leading empty token, trailing empty tokens are dropped, an empty
    text gives one empty token and a text without word characters gives none. NULL stays NULL.
    """
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, TRAILING_SEPARATORS, "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_PATTERN))
    )


def is_matchable_word(word: Column | str) -> Column:
    """True when ``word`` could equal a token: a non-empty run of ``[a-z0-9_]``."""
    return F.coalesce(_col(word).rlike(r"^[a-z0-9_]+\z"), F.lit(False))
