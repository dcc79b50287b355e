"""From raw documents to token ids, in five stages that each write a table.

Each stage takes the session, the documents its predecessor kept and the folder
of the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableprofile.llm import bpe
from tableprofile.llm.mixing import mix_documents
from tableprofile.llm.near_duplicates import near_duplicates
from tableprofile.llm.passages import repeated_passages, without_passages
from tableprofile.llm.queries import judged, mixing_columns, vocabulary_path
from tableprofile.llm.storage import saved


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less those whose id is listed; the list is stored first, so that Spark knows its size."""
    return docs.join(saved(rejected.select("doc_id"), "rejected"), "doc_id", "left_anti").select(*docs.columns)


def drop_bad_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are more likely bad than good by their text and site."""
    return _without(docs, judged(docs, tables_dir).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are 80% alike."""
    return _without(docs, near_duplicates(docs).where("NOT kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 50 or more words that an earlier document has; n_chars follows the text."""
    left = without_passages(docs, saved(repeated_passages(docs), "passages"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw documents so that small sources, languages and topics gain weight."""
    return mix_documents(docs, mixing_columns()).where("chosen").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text that is left."""
    return docs.select("doc_id", bpe.encode("text", bpe.prepare(docs, vocabulary_path())).alias("token_ids"))


STAGES = [
    ("quality", drop_bad_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
