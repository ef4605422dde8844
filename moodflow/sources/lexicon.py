"""Load a lexicon: a tab-separated file of word and integer score with no header, or a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.lexicon import INLINE_LIMIT, Lexicon
from moodflow.schemas import LEXICON
from moodflow.sources.storage import Fs
from moodflow.sources.tables import read_table, table_path


def read_lexicon_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>score`` lines with a declared schema; a score that is not an integer fails."""
    return (
        spark.read.schema(LEXICON)
        .option("sep", "\t")
        .option("quote", "")
        .option("escape", "")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def lexicon_scan(table: DataFrame) -> DataFrame:
    """The lexicon's entries, as stored, after validation (fails on NULL scores or repeated words)."""
    return Lexicon.from_table(table).table


def load_lexicon(spark: SparkSession, path: str, inline_limit: int = INLINE_LIMIT) -> Lexicon:
    """Load and validate a TSV lexicon file."""
    return Lexicon.from_table(read_lexicon_tsv(spark, path), inline_limit)


# Validated lexicons of this process, keyed by application, path and the files' fingerprint, so
# jobs run one after another load an unchanged lexicon once; a changed file is validated again.
_LOADED: dict[tuple, Lexicon] = {}
_KEEP = 8


def lexicon_from_tables(spark: SparkSession, root: str, inline_limit: int = INLINE_LIMIT,
                        name: str = "sentiment_lexicon") -> Lexicon:
    """Load and validate the lexicon table ``name`` kept in folder ``root``."""
    path = table_path(root, name)
    key = (spark.sparkContext.applicationId, path, Fs(spark, path).fingerprint(), inline_limit)
    lex = _LOADED.get(key)
    if lex is None:
        lex = Lexicon.from_table(read_table(spark, root, name), inline_limit)
        while len(_LOADED) >= _KEEP:
            _LOADED.pop(next(iter(_LOADED)))
        _LOADED[key] = lex
    return lex
