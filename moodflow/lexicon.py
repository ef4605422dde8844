"""The sentiment lexicon: a validated (word, score) table and the lookup expressions built from it.

Lookup scoring needs no shuffle: the matchable words of a lexicon of bounded size are inlined into
the plan as hash sets (``IN`` lists become ``InSet``), so every row is scored where it is read, in
batch and in streams alike. A lexicon above ``inline_limit`` entries is never collected; it is
joined to the exploded tokens instead (same results, one shuffle).
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions.text import is_matchable_word, words, words_sql
from moodflow.sources.storage import pin_rows

# Entries a lexicon may have and still be inlined into expressions or broadcast. The usual word
# lists hold a few thousand entries; this bound keeps the driver-side copy and the plan small.
INLINE_LIMIT = 200_000

MATCHED = "_matched"
MATCH_TYPE = "array<struct<word:string,score:int>>"


class LexiconError(ValueError):
    """The word list is faulty: a score is missing or a word occurs twice."""


def validate(table: DataFrame) -> int:
    """Check a (word, score) table in one aggregation and return its number of entries.

    Fails on a NULL score or a word that occurs more than once (exact comparison).
    """
    row = table.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("score").isNull()).alias("null_scores"),
        F.count("word").alias("words"),
        F.count_distinct("word").alias("distinct_words"),
    ).first()
    if row["null_scores"]:
        raise LexiconError(f"lexicon has {row['null_scores']} entries without a score")
    if row["words"] != row["distinct_words"]:
        raise LexiconError(f"lexicon repeats {row['words'] - row['distinct_words']} word(s)")
    return int(row["n"])


# The same rule as functions.text.is_matchable_word, applied to rows already on the driver.
_MATCHABLE = re.compile(r"[a-z0-9_]+\Z")


def _check_rows(rows) -> None:
    nulls = sum(1 for _, score in rows if score is None)
    if nulls:
        raise LexiconError(f"lexicon has {nulls} entries without a score")
    present = [w for w, _ in rows if w is not None]
    repeated = len(present) - len(set(present))
    if repeated:
        raise LexiconError(f"lexicon repeats {repeated} word(s)")


@dataclass
class Lexicon:
    """A validated lexicon. Build it with :meth:`from_table`."""

    table: DataFrame
    size: int
    inline_limit: int = INLINE_LIMIT
    by_score: dict[int, list[str]] | None = field(default=None, repr=False)

    @classmethod
    def from_table(cls, table: DataFrame, inline_limit: int = INLINE_LIMIT) -> "Lexicon":
        """Validate ``table`` (word, score) and prepare its lookup.

        At most ``inline_limit`` + 1 rows are fetched: a lexicon within the bound is validated and
        inlined from that one fetch; a larger one is validated by an aggregation and never collected.
        """
        table = table.select(F.col("word").cast("string"), F.col("score").cast("int"))
        rows = table.limit(inline_limit + 1).collect()
        if len(rows) > inline_limit:
            return cls(table=table, size=validate(table), inline_limit=inline_limit, by_score=None)
        _check_rows(rows)
        by_score: dict[int, list[str]] = {}
        for word, score in rows:
            if word is not None and _MATCHABLE.match(word):
                by_score.setdefault(score, []).append(word)
        for ws in by_score.values():
            ws.sort()
        return cls(table=table, size=len(rows), inline_limit=inline_limit, by_score=by_score)

    @property
    def inline(self) -> bool:
        """True when the matchable words are held on the driver and inlined into expressions."""
        return self.by_score is not None

    @property
    def broadcastable(self) -> bool:
        """True when the lexicon is within the bound that allows broadcasting it."""
        return self.size <= self.inline_limit

    def matchable_table(self) -> DataFrame:
        """The entries that can equal a token, broadcast when within the bound."""
        t = self.table.filter(is_matchable_word("word"))
        return F.broadcast(t) if self.broadcastable else t

    def matches_sql(self, tokens_sql: str) -> str:
        """SQL for array<struct<word, score>>: the lexicon words among ``tokens_sql``, in order, repeats kept.

        Only matchable words (``[a-z0-9_]+``) are inlined, so they need no quoting; the whole
        lookup is built as one expression string (one call into the JVM, not one per word).
        """
        if not self.inline:
            raise ValueError("lexicon too large to inline; use with_matches on a DataFrame")
        everything = [w for ws in self.by_score.values() for w in ws]
        if not everything:
            return f"CAST(array() AS {MATCH_TYPE})"

        def in_list(ws: list[str]) -> str:
            return "t IN (" + ", ".join(f"'{w}'" for w in ws) + ")"

        case = " ".join(f"WHEN {in_list(ws)} THEN {score}" for score, ws in sorted(self.by_score.items()))
        return (
            f"transform(filter({tokens_sql}, t -> {in_list(everything)}), "
            f"t -> named_struct('word', t, 'score', CASE {case} END))"
        )

    def with_matches(self, df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add column ``_matched`` (see :meth:`matches_sql`) for the words of ``text_col``.

        A lexicon beyond the inline bound is joined to the exploded tokens instead: rows get ids, are
        pinned (see :func:`pin_rows`), and their hits are gathered back per row id.
        """
        if self.inline:
            return df.withColumn(MATCHED, F.expr(self.matches_sql(words_sql(text_col))))
        if df.isStreaming:
            raise ValueError(
                f"a stream is scored with an inlined lexicon; this one has {self.size} entries, "
                f"above the bound of {self.inline_limit}"
            )
        # Large lexicon: explode tokens, join on the word, and gather the hits back per row.
        base = df.withColumn("_rid", F.monotonically_increasing_id())
        base = pin_rows(base)
        hits = (
            base.select("_rid", F.posexplode(words(text_col)).alias("_pos", "word"))
            .join(self.table.filter(is_matchable_word("word")), "word")
            .groupBy("_rid")
            .agg(F.array_sort(F.collect_list(F.struct("_pos", "word", "score"))).alias("_h"))
        )
        return (
            base.join(hits, "_rid", "left")
            .withColumn(
                MATCHED,
                F.coalesce(
                    F.transform("_h", lambda h: F.struct(h["word"].alias("word"), h["score"].alias("score"))),
                    F.array().cast(MATCH_TYPE),
                ),
            )
            .drop("_rid", "_h")
        )


def sentiment_of(matched: Column) -> Column:
    """int: the sum of the matched words' scores."""
    return F.aggregate(matched, F.lit(0), lambda acc, m: acc + m["score"])


def passion_of(matched: Column) -> Column:
    """int: the sum of the absolute values of the matched words' scores."""
    return F.aggregate(matched, F.lit(0), lambda acc, m: acc + F.abs(m["score"]))
