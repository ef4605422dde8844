"""The corpus operators applied to whole tables: each takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.centroids import cluster
from moodflow.llm.language import fit_languages, predict_language
from moodflow.llm.license_scan import scan_licenses
from moodflow.llm.mixing import mix
from moodflow.llm.near_duplicates import near_duplicates
from moodflow.llm.nearest import nearest_neighbours
from moodflow.llm.ngram_join import jaccard_groups
from moodflow.llm.packing import pack
from moodflow.llm.personal_data import KINDS, find_personal_data, fit_redactor
from moodflow.llm.quality import rate_quality
from moodflow.llm.ranked_search import search
from moodflow.llm.separator_scan import count_tokens, write_flat_files
from moodflow.llm.token_store import read_tokens, write_tokens
from moodflow.llm.tokens import tokenizer_path
from moodflow.sources.storage import materialize, new_work_dir
from moodflow.sources.tables import table_path

TOKENIZER = "word_bpe_49k.json"
#: The id of that tokenizer's <|endoftext|>.
END_OF_TEXT = 49407
#: The part that each kind of document is to have of a training corpus's tokens.
MIXTURE = {"good": 0.9, "plain": 0.07, "toxic": 0.03}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, found by the separators in flat token files written from them."""
    folder = new_work_dir(spark, "flat-tokens")
    written = write_flat_files(_table(spark, root, "documents"), folder, tokenizer_path(TOKENIZER), END_OF_TEXT)
    written = materialize(written, "flat-token-files")
    counts = count_tokens(written.select("file"), folder, END_OF_TEXT)
    return written.join(counts, ["file", "position"]).select("doc_id", "n_tokens", "file", "position", "start")


def license_statements(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices in every document."""
    return scan_licenses(_table(spark, root, "documents"))


def document_domains(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, domain) of the labelled documents: toxic, or else good or plain by their quality."""
    domain = "case when toxic = 1 then 'toxic' when quality = 1 then 'good' when quality = 0 then 'plain' end domain"
    return _table(spark, root, "labels").selectExpr("doc_id", domain)


def document_rates(spark: SparkSession, root: str) -> DataFrame:
    """How often each document should occur for good, plain and toxic text to have their parts of the tokens."""
    return mix(_table(spark, root, "documents"), document_domains(spark, root), MIXTURE)


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as compressed token files, read back: where each begins, its length and checksum."""
    folder = new_work_dir(spark, "tokens")
    files = write_tokens(_table(spark, root, "documents"), folder, tokenizer_path(TOKENIZER), end_id=1)
    return read_tokens(materialize(files, "token-files"), folder)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the others are ``held_out``."""
    docs = _table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    found = predict_language(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of strict spans, their checksum, and all spans."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_redactor(docs))
    listed = lambda spans: f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(strict, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed("strict")), 256).alias("base_sha256"),
                        F.expr(listed("spans")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding, among all others."""
    vectors = _table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdicts for every document, with cutoffs fitted on the labelled ones."""
    return rate_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in training sequences of 4096 tokens."""
    return pack(_table(spark, root, "documents"), tokenizer_path(TOKENIZER), end_id=2)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return near_duplicates(_table(spark, root, "documents"), percent=85)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings in eight clusters, after ten rounds of moving the centroids."""
    return cluster(_table(spark, root, "embeddings"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that score highest for the text of each benchmark item."""
    return search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by at least 80 % of common five-word shingles, with no link missed."""
    return jaccard_groups(_table(spark, root, "documents"))
