"""JSON codec for tweets, built on Spark's Variant type.

``from_json`` is too lenient for strict decoding (it reads the number 1 as the string "1"), so values
are parsed to Variant and every field's JSON type is checked with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.schemas import TWEET_COLUMNS

ON_MALFORMED = ("fail", "drop")


def parse(value: Column, on_malformed: str = "fail") -> Column:
    """Parse JSON text to Variant. ``fail`` raises on malformed text; ``drop`` yields NULL for it."""
    if on_malformed not in ON_MALFORMED:
        raise ValueError(f"on_malformed must be one of {ON_MALFORMED}, got {on_malformed!r}")
    return F.parse_json(value) if on_malformed == "fail" else F.try_parse_json(value)


def json_type(v: Column, path: str) -> Column:
    """JSON type name at ``path`` ('STRING', 'BOOLEAN', 'BIGINT', 'VOID', 'OBJECT<…>', …); NULL when absent."""
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def has_type(v: Column, path: str, type_name: str) -> Column:
    """True when the JSON value at ``path`` has exactly the type ``type_name``; false when absent."""
    return F.coalesce(json_type(v, path) == F.lit(type_name), F.lit(False))


def is_object(v: Column) -> Column:
    """True when the parsed value is a JSON object."""
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def string_array_ok(v: Column, path: str) -> Column:
    """True when the value at ``path`` is an array whose elements are all JSON strings ([] included)."""
    kind = json_type(v, path)
    arr = F.try_variant_get(v, path, "array<string>")
    no_nulls = F.size(arr) == F.size(F.array_compact(arr))
    return F.coalesce(
        ((kind == F.lit("ARRAY<STRING>")) & no_nulls) | ((kind == F.lit("ARRAY<VOID>")) & (F.size(arr) == 0)),
        F.lit(False),
    )


def sorted_set(arr: Column) -> Column:
    """Distinct values sorted ascending by code point (UTF-8 byte order); NULL elements sort first."""
    return F.sort_array(F.array_distinct(arr))


_STRING_FIELDS = ["id", "text", "countryCode", "stateCode", "city"]


def tweet_ok(v: Column) -> Column:
    """True when parsed JSON ``v`` is a seven-field tweet of exactly the right JSON types.

    id, text, countryCode, stateCode and city must be JSON strings, retweet a JSON boolean and
    hashtags an array of JSON strings only. Extra fields are ignored.
    """
    ok = has_type(v, "$.retweet", "BOOLEAN") & string_array_ok(v, "$.hashtags")
    for name in _STRING_FIELDS:
        ok = ok & has_type(v, f"$.{name}", "STRING")
    return ok


def tweet_fields(v: Column) -> list[Column]:
    """The seven tweet columns read from parsed JSON ``v`` (check :func:`tweet_ok` first)."""
    fields = {name: F.variant_get(v, f"$.{name}", "string") for name in _STRING_FIELDS}
    fields["hashtags"] = sorted_set(F.variant_get(v, "$.hashtags", "array<string>"))
    fields["retweet"] = F.variant_get(v, "$.retweet", "boolean")
    return [fields[c].alias(c) for c in TWEET_COLUMNS]


def tweet_from_variant(v: Column) -> Column:
    """struct of the seven tweet columns, NULL unless :func:`tweet_ok` (single-expression form)."""
    return F.when(tweet_ok(v), F.struct(*tweet_fields(v)))


def keep_if(ok: Column, fields: list[Column], struct_type: str) -> Column:
    """A generator yielding one row of ``fields`` when ``ok`` holds and none otherwise.

    Used instead of a filter so the optimizer cannot push the check below the projection that
    parses the JSON (which would parse each value again inside the filter).
    """
    return F.inline(F.when(ok, F.array(F.struct(*fields))).otherwise(F.array().cast(f"array<{struct_type}>")))


TWEET_STRUCT = "struct<id:string,text:string,hashtags:array<string>,retweet:boolean,countryCode:string,stateCode:string,city:string>"


def decode_tweets(df: DataFrame, value_col: str, on_malformed: str = "fail", keep: list[str] | None = None) -> DataFrame:
    """Rows of ``df`` whose JSON ``value_col`` decodes as a tweet, as the seven tweet columns plus ``keep``.

    The strict shape check reads the value parsed to Variant (exact JSON types); the fields of the
    rows that pass are then read with ``from_json`` and the tweet schema, which is cheaper than
    extracting each field from the Variant and gives the same values once the types are known to
    be right. Each step is its own projection (the check ends in a generator, not a filter), so
    nothing is parsed twice for the same purpose.
    """
    keep = keep or []
    raw = F.col(value_col)
    parsed = df.select(*keep, raw.alias("_raw"), parse(raw, on_malformed).alias("_v"))
    checked = parsed.select(*keep, "_raw", tweet_ok(F.col("_v")).alias("_ok"))
    typed = checked.select(
        *keep, "_ok", F.when(F.col("_ok"), F.from_json(F.col("_raw"), TWEET_STRUCT)).alias("_t")
    )
    rows = typed.select(
        *keep, F.inline(F.when(F.col("_ok"), F.array("_t")).otherwise(F.array().cast(f"array<{TWEET_STRUCT}>")))
    )
    return rows.select(*[sorted_set(F.col(c)).alias(c) if c == "hashtags" else F.col(c) for c in TWEET_COLUMNS], *keep)


def tweet_json(extra: dict[str, Column] | None = None) -> Column:
    """The seven-field tweet JSON of the current row, in declaration order, NULLs written as null.

    ``extra`` fields are appended after the seven, in the order given.
    """
    cols = [F.col(c) for c in TWEET_COLUMNS]
    if extra:
        cols += [c.alias(n) for n, c in extra.items()]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
