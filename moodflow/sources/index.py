"""The search index of tweet documents keyed by id.

``IndexStore`` keeps the index as numbered Parquet versions under a shared folder. An upsert reads
the current version and writes the next one (the version being read is never overwritten); a
missing index is created by the first upsert. ``EsIndex`` targets an Elasticsearch resource through
the elasticsearch-spark connector with ``es.mapping.id`` so a rewrite replaces the document.
``open_index`` picks one by location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.functions.text import words
from moodflow.schemas import TWEET, TWEET_COLUMNS
from moodflow.sources.storage import Fs, numbered

_VERSION = "v="


def latest_per_key(docs: DataFrame, key: str, order_cols: list[str], columns: list[str]) -> DataFrame:
    """One document per key: the one greatest in ``order_cols`` (partial-aggregated ``max_by``)."""
    doc = F.struct(*[F.col(c) for c in columns])
    order = F.struct(*[F.col(c) for c in order_cols])
    return docs.groupBy(key).agg(F.max_by(doc, order).alias("_d")).select("_d.*")


def merge_documents(current: DataFrame, new_docs: DataFrame, key: str = "id") -> DataFrame:
    """Keys in ``new_docs`` take the new document; other keys keep theirs unchanged."""
    kept = current.join(new_docs.select(key), key, "left_anti")
    return kept.unionByName(new_docs)


class IndexStore:
    """A document index kept as versions ``v=<n>`` of a Parquet table under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = TWEET, key: str = "id"):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.columns = [f.name for f in schema.fields]

    def versions(self) -> list[int]:
        """Complete versions of the index, oldest first."""
        fs = Fs(self.spark, self.root)
        return [n for n in numbered(fs.children(), _VERSION) if fs.exists(f"{_VERSION}{n}/_SUCCESS")]

    def read(self) -> DataFrame:
        """The current documents; an empty table when the index does not exist yet."""
        vs = self.versions()
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/{_VERSION}{vs[-1]}")

    def _write(self, docs: DataFrame) -> int:
        started = numbered(Fs(self.spark, self.root).children(), _VERSION)  # also those of failed writes
        n = (started[-1] + 1) if started else 1
        docs.select(*self.columns).write.mode("errorifexists").parquet(f"{self.root}/{_VERSION}{n}")
        return n

    def replace(self, docs: DataFrame) -> int:
        """Write ``docs`` (unique keys) as the next version as they are."""
        return self._write(docs)

    def upsert(self, docs: DataFrame, order_cols: list[str] | None = None, first: DataFrame | None = None) -> int:
        """Insert or replace documents by key and return the new version number.

        ``first`` has the documents of an index that doesn't exist yet; they are merged in the same write.

        With ``order_cols``, a key occurring several times in ``docs`` takes the document greatest
        in that order; without, keys in ``docs`` must be unique. Upserting the same documents twice
        gives the same index as upserting them once.
        """
        new = latest_per_key(docs, self.key, order_cols, self.columns) if order_cols else docs.select(*self.columns)
        current = first.select(*self.columns) if first is not None and not self.versions() else self.read()
        return self._write(merge_documents(current, new, self.key))


def index_query_scan(docs: DataFrame, q: str = "") -> DataFrame:
    """Typed documents whose text has the word ``q`` (case-insensitive; "" means all).

    Documents with a NULL field are dropped, as a typed reader needs all seven; hashtags are sorted.
    """
    out = docs
    for c in TWEET_COLUMNS:
        out = out.filter(F.col(c).isNotNull())
    if q:
        out = out.filter(F.array_contains(words("text"), F.lower(F.lit(q))))
    return out.select(*[F.array_sort("hashtags").alias("hashtags") if c == "hashtags" else F.col(c) for c in TWEET_COLUMNS])


ELASTICSEARCH = "es://"


class EsIndex:
    """An Elasticsearch resource at ``es://host:port[,host:port]/index``; needs the elasticsearch-spark package.

    ``options`` go to the connector as they are (authentication, for example).
    """

    def __init__(self, spark: SparkSession, location: str, options: dict | None = None, key: str = "id"):
        nodes, _, self.resource = location.removeprefix(ELASTICSEARCH).partition("/")
        self.spark, self.key = spark, key
        self.options = {"es.nodes": nodes, "es.mapping.id": key, "es.index.auto.create": "true",
                        "es.read.field.as.array.include": "hashtags", **(options or {})}

    def upsert(self, docs: DataFrame, order_cols: list[str] | None = None, first: DataFrame | None = None) -> None:
        """Write documents by id (the connector replaces a document with the same id); ``first`` is written before."""
        new = latest_per_key(docs, self.key, order_cols, TWEET_COLUMNS) if order_cols else docs.select(*TWEET_COLUMNS)
        for table in (first, new):
            if table is not None:
                table.write.format("es").options(**self.options).mode("append").save(self.resource)

    def read(self, query: str | Column = "") -> DataFrame:
        """Documents, optionally restricted by a query-string (``es.query``) or a Column filter."""
        reader = self.spark.read.schema(TWEET).format("es").options(**self.options)
        if isinstance(query, str) and query:
            reader = reader.option("es.query", query)
        df = reader.load(self.resource)
        return df.filter(query) if isinstance(query, Column) else df


def open_index(spark: SparkSession, location: str, options: dict | None = None) -> IndexStore | EsIndex:
    """The index at ``es://host:port/index``, or the one kept in a folder."""
    return EsIndex(spark, location, options) if location.startswith(ELASTICSEARCH) else IndexStore(spark, location)


def document_ids(values: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``id``: the JSON object's id field as text when it is a string or an integer, else NULL."""
    v = F.try_parse_json(F.col(value_col))
    parsed = values.withColumn("_v", v)
    kind = F.schema_of_variant(F.variant_get(F.col("_v"), "$.id", "variant"))
    is_int = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$")
    ok = F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT<") & ((kind == "STRING") | is_int), F.lit(False))
    return parsed.withColumn("id", F.when(ok, F.variant_get(F.col("_v"), "$.id", "string"))).drop("_v")
