"""From raw documents to packed training sequences, in five stages.

Each stage is a function of the session, the documents that the last one kept and the folder of the
tables. All but the last return documents with the columns that they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodflow.llm.language import fit_languages, keep_known_languages
from moodflow.llm.mixing import thin_out
from moodflow.llm.near_duplicates import drop_near_duplicates
from moodflow.llm.packing import pack
from moodflow.llm.personal_data import fit_redactor, redact
from moodflow.llm.queries import MIXTURE, TOKENIZER, document_domains
from moodflow.llm.tokens import tokenizer_path
from moodflow.sources.storage import materialize
from moodflow.sources.tables import table_path


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, or in no language that the corpus's labels teach."""
    return keep_known_languages(docs, fit_languages(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest doc_id."""
    return drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place in every text."""
    return redact(docs, fit_redactor(docs))


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Thin out plain and toxic documents until they have no more than their parts of the tokens."""
    limits = {domain: part for domain, part in MIXTURE.items() if domain != "good"}
    return thin_out(docs, document_domains(spark, sf_dir), limits)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut all documents into pieces and place these, with their ids, in sequences of 4096 tokens."""
    return pack(docs, tokenizer_path(TOKENIZER), end_id=2, with_ids=True)


STAGES = [
    ("language", keep_languages),
    ("near duplicates", drop_copies),
    ("personal data", redact_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is stored before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
