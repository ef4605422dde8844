"""License statements in texts, found by diagonal voting.

The hash of every pair of neighbouring words is joined to the places that it has in the templates. A
match at word p of a text and place q of a template votes for the diagonal p - q, where the template
would begin. Votes on neighbouring diagonals are put together, which allows for words put in or left
out, and a span counts if they cover enough of the template's places. Licenses of one family share
most of their wording, so the words that tell them apart are then looked up in the span's text.
Phrases count only where all their words stand in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters between words, as a regular expression.
BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: Short phrases with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Wording of license notices, of 63 words at most, to be found also where it was changed a little.
NOTICES = {
    "licensed under cc by": "cc-by",
    "licensed under a creative commons attribution license": "cc-by",
    "creative commons attribution 4 0 international license": "cc-by",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "under the terms of the gnu general public license": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Words in a notice of a family, and what they make of its label.
VARIANTS = {
    "cc-by": {"-nc": ("nc", "noncommercial", "commercial"), "-sa": ("sa", "sharealike", "alike"),
              "-nd": ("nd", "noderivatives", "noderivs", "derivatives", "derivs")},
    "gpl": {"lgpl": ("lesser",), "agpl": ("affero",)},
}
#: Diagonals apart that still belong to one span.
REACH = 2


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(f"[^{BETWEEN}]+"), F.lit(0))


def _pairs(words: str) -> Column:
    """The hashes of neighbouring words, after a 0 that stands for the text itself."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda k: F.xxhash64(F.get(words, k - 1), F.get(words, k)))
    return F.when(F.size(words) > 1, F.concat(F.array(F.lit(0).cast("long")), hashes)).otherwise(
        F.array(F.lit(0).cast("long")))


def _telling(words: str) -> Column:
    """The places of the words that tell licenses of a family apart: (at, word)."""
    telling = F.array(*(F.lit(w) for family in VARIANTS.values() for forms in family.values() for w in forms))
    placed = F.filter(F.transform(words, lambda w, k: F.struct(k.alias("at"), w.alias("word"))),
                      lambda p: F.array_contains(telling, p["word"]))
    return F.when(F.arrays_overlap(words, telling), placed).otherwise(F.expr("cast(array() as array<struct<at:int,word:string>>)"))


def _variant() -> Column:
    """The label of a span, by the words in it."""
    def named(forms: tuple[str, ...]) -> Column:
        inside = lambda p: p["at"].between(F.col("start"), F.col("start") + F.col("votes") + REACH) & p["word"].isin(*forms)
        return F.exists("telling", inside)

    license = F.concat(F.lit("cc-by"), *(F.when(named(forms), F.lit(part)).otherwise("") for part, forms in VARIANTS["cc-by"].items()))
    gnu = F.coalesce(*(F.when(named(forms), F.lit(label)) for label, forms in VARIANTS["gpl"].items()), F.lit("gpl"))
    return F.when(F.col("exact"), F.col("label")).when(F.col("label") == "cc-by", license).when(
        F.col("label") == "gpl", gnu).otherwise(F.col("label"))


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(hash, place, template, label, votes, exact): a row for each word pair of each template."""
    rows = [(text, label, exact) for exact, texts in ((True, phrases), (False, notices)) for text, label in texts.items()]
    texts = spark.createDataFrame(rows, "template string, label string, exact boolean")
    texts = texts.withColumn("words", _words(F.col("template")))
    texts = texts.withColumn("votes", F.size("words") - 1)
    places = texts.select("template", "label", "votes", "exact", F.posexplode(_pairs("words")).alias("place", "hash"))
    whole = spark.sql("select '' template, '' label, 0 votes, true exact, 0 place, 0L hash")
    return places.where("place > 0").unionByName(whole)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  share: float = 0.8) -> DataFrame:
    """Find license statements in every whole text of ``docs`` (doc_id, text).

    Returns one row per row: doc_id, n_words, n_base (places of ``phrases``), first_word and last_word
    (the first and last word at which one starts, counted from 0, else null), base_labels and labels
    (distinct labels of phrases, and of phrases and notices, sorted, comma-joined), score (the largest
    share of a template found, else 0) and spans (start and template of each statement). A notice
    counts if ``share`` of its different word pairs are found; a pair that a text repeats counts once.
    Words are runs of ASCII letters, digits and other than ASCII characters. Null texts are empty; rows
    that repeat a doc_id stay apart.
    """
    templates = F.broadcast(_templates(docs.sparkSession, phrases, notices))  # as many rows as the templates have words
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        _words(F.col("text").cast("string")).alias("words"))
    # what needs a whole text is found before its words become rows, or it would be found again for each of them
    texts = texts.select("row", "doc_id", F.size("words").alias("n_words"), _telling("words").alias("telling"),
                         _pairs("words").alias("pairs"))
    pairs = texts.select("row", "doc_id", "n_words", "telling", F.posexplode_outer("pairs").alias("at", "hash"))
    key = ["row", "doc_id", "n_words"]
    ballots = pairs.join(templates, "hash").withColumn("start", F.col("at") - F.col("place")).withColumn("label", _variant())
    lines = ballots.groupBy(*key, "template", "label", "votes", "exact", "start").agg(F.count("*").alias("found"), F.bit_or(F.expr("shiftleft(1L, place)")).alias("places"))

    near = Window.partitionBy("row", "template").orderBy("start").rangeBetween(-REACH, REACH)
    lines = lines.withColumn("near", F.when(F.col("exact"), F.col("found")).otherwise(F.bit_count(F.bit_or("places").over(near))))
    rank = F.struct("near", "found", -F.col("start"))
    lines = lines.withColumn("best", F.col("exact") | (rank == F.max(rank).over(near)))
    sure = (F.col("votes") > 0) & F.when(F.col("exact"), F.col("near") == F.col("votes")).otherwise(
        F.col("best") & (F.col("near") >= share * F.col("votes")))
    base = sure & F.col("exact")
    joined = lambda chosen: F.array_join(F.sort_array(F.collect_set(F.when(chosen, F.col("label")))), ",")
    return lines.groupBy(*key).agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(sure).alias("labels"),
        F.coalesce(F.max(F.when(sure, F.col("near") / F.col("votes"))), F.lit(0.0)).alias("score"),
        F.sort_array(F.collect_list(F.when(sure, F.struct("start", "template")))).alias("spans"),
    ).withColumn("n_words", F.col("n_words").cast("long")).drop("row")
