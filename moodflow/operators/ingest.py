"""Turn received posts into typed tweets.

Two ingest paths exist and they disagree on purpose: structured statuses from the live feed keep
a place with missing fields (as ""), raw API JSON drops such a post; the feed's ``countryCode`` is
the country's name, the API's is its code; the feed keeps empty hashtags, the API path drops them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodflow.functions import json as J
from moodflow.functions.places import city_state
from moodflow.schemas import TWEET_COLUMNS


def _empty_tags() -> Column:
    return F.array().cast("array<string>")


def _or_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def status_hashtags(entities: Column | str = "entities") -> Column:
    """Sorted distinct hashtag texts of a status: case kept, "" kept, NULL elements dropped; [] when absent."""
    ent = F.col(entities) if isinstance(entities, str) else entities
    texts = F.transform(ent["hashtags"], lambda h: h["text"])
    return F.coalesce(J.sorted_set(F.filter(texts, lambda t: t.isNotNull())), _empty_tags())


def _status_place(statuses: DataFrame) -> DataFrame:
    p = F.col("place")
    return statuses.filter(p.isNotNull()).withColumn(
        "_cs", city_state(_or_empty(p["place_type"]), _or_empty(p["name"]), _or_empty(p["full_name"]))
    )


def status_ingest(statuses: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Structured statuses -> tweets. Statuses without a place are dropped; NULL place fields become "".

    ``keep`` names status columns (such as ``received_at``) to carry after the seven tweet columns.
    """
    return _status_place(statuses).select(
        F.col("id").cast("string").alias("id"),
        F.col("text"),
        status_hashtags().alias("hashtags"),
        F.col("retweeted_status").isNotNull().alias("retweet"),
        _or_empty(F.col("place.country")).alias("countryCode"),
        F.col("_cs.stateCode").alias("stateCode"),
        F.col("_cs.city").alias("city"),
        *(keep or []),
    )


def hashtag_sets(statuses: DataFrame) -> DataFrame:
    """(id, hashtags): each status's hashtag entities reduced to a sorted set, one row per status."""
    return statuses.select("id", status_hashtags().alias("hashtags"))


def place_city_state(statuses: DataFrame) -> DataFrame:
    """(id, city, stateCode) for every status with a place."""
    return _status_place(statuses).select("id", F.col("_cs.city").alias("city"), F.col("_cs.stateCode").alias("stateCode"))


_PLACE_FIELDS = ["country_code", "place_type", "full_name", "name"]


def _payload_ok(v: Column) -> Column:
    ok = J.has_type(v, "$.id_str", "STRING") & J.has_type(v, "$.text", "STRING") & J.has_type(v, "$.retweeted", "BOOLEAN")
    for f in _PLACE_FIELDS:
        ok = ok & J.has_type(v, f"$.place.{f}", "STRING")
    return ok


def _payload_hashtags(v: Column) -> Column:
    items = F.try_variant_get(v, "$.entities.hashtags", "array<variant>")
    texts = F.transform(
        items,
        lambda x: F.when(J.has_type(x, "$.text", "STRING"), F.variant_get(x, "$.text", "string")),
    )
    return F.coalesce(J.sorted_set(F.filter(texts, lambda t: t.isNotNull() & (t != ""))), _empty_tags())


# The payload fields raw ingest reads besides the hashtags (their JSON types are checked first).
_PAYLOAD_FIELDS = (
    "struct<id_str:string,text:string,retweeted:boolean,"
    "place:struct<country_code:string,place_type:string,full_name:string,name:string>>"
)


def raw_json_ingest(payloads: DataFrame, on_malformed: str = "fail", payload_col: str = "payload") -> DataFrame:
    """Raw API JSON -> tweets; posts of the wrong shape are dropped, malformed JSON fails unless 'drop'.

    The payload is parsed to Variant once to check the JSON types and to collect the hashtag texts
    (only string texts count); the plain fields of the payloads that pass are read with
    ``from_json``, which skips the parts of the document no job uses.
    """
    raw = F.col(payload_col)
    parsed = payloads.select(raw.alias("_raw"), J.parse(raw, on_malformed).alias("_v"))
    v = F.col("_v")
    checked = parsed.select("_raw", _payload_ok(v).alias("_ok"), _payload_hashtags(v).alias("_tags"))
    ok = F.col("_ok")
    typed = checked.select(
        ok,
        F.when(ok, F.struct(F.from_json(F.col("_raw"), _PAYLOAD_FIELDS).alias("p"), F.col("_tags").alias("tags"))).alias("_r"),
    )
    row_type = f"struct<p:{_PAYLOAD_FIELDS},tags:array<string>>"
    rows = typed.select(F.inline(F.when(ok, F.array("_r")).otherwise(F.array().cast(f"array<{row_type}>"))))
    place = F.col("p.place")
    cs = city_state(place["place_type"], place["name"], place["full_name"])
    return rows.select(
        F.col("p.id_str").alias("id"),
        F.col("p.text").alias("text"),
        F.col("tags").alias("hashtags"),
        F.col("p.retweeted").alias("retweet"),
        place["country_code"].alias("countryCode"),
        cs["stateCode"].alias("stateCode"),
        cs["city"].alias("city"),
    )


def raw_json_rejects(payloads: DataFrame) -> DataFrame:
    """The payloads raw ingest drops, with reason 'malformed', 'not_object' or 'wrong_shape'."""
    parsed = payloads.select("payload", "received_at", F.try_parse_json(F.col("payload")).alias("_v"))
    v = F.col("_v")
    reason = (
        F.when(v.isNull(), F.lit("malformed"))
        .when(~J.is_object(v), F.lit("not_object"))
        .when(~_payload_ok(v), F.lit("wrong_shape"))
    )
    return parsed.select("payload", "received_at", reason.alias("reason")).filter(F.col("reason").isNotNull())
