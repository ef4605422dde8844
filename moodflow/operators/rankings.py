"""Top-k reports. Each is a bounded ``ORDER BY … LIMIT n`` (a per-task top-n, then a merge of at
most n rows per task), with deterministic tie-breakers and a 1-based ``position``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` rows of ``df`` in ``order`` with their position, then ``columns``."""
    top = df.select(*columns).orderBy(*order).limit(n)
    # The window runs over at most n rows, after the limit.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *columns)


def _tweet_order(value: str, descending: bool) -> list[Column]:
    first = F.col(value).desc() if descending else F.col(value).asc()
    return [first, F.col("id").asc(), F.col("text").asc()]


def most_passionate(scored: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the highest passion (then id, then text ascending)."""
    return top_n(scored, _tweet_order("passion", True), n, ["id", "text", "passion"])


def most_positive(scored: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the highest sentiment (then id, then text ascending); no sign filter."""
    return top_n(scored, _tweet_order("sentiment", True), n, ["id", "text", "sentiment"])


def most_negative(scored: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the lowest sentiment (then id, then text ascending); no sign filter."""
    return top_n(scored, _tweet_order("sentiment", False), n, ["id", "text", "sentiment"])


def states_by(means: DataFrame, score_col: str, n: int = 55) -> DataFrame:
    """The n states with the highest ``score_col`` (then stateCode ascending); "" competes too."""
    return top_n(means, [F.col(score_col).desc(), F.col("stateCode").asc()], n, ["stateCode", score_col])


def states_by_passion(means: DataFrame, n: int = 55) -> DataFrame:
    """The n states with the highest mean passion per tweet."""
    return states_by(means, "passion_score", n)


def states_by_sentiment(means: DataFrame, n: int = 55) -> DataFrame:
    """The n states with the highest mean sentiment per tweet."""
    return states_by(means, "sentiment_score", n)
