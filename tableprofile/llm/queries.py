"""The operators applied to the corpus tables: one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableprofile.llm import bpe, chat, language
from tableprofile.llm.filter_audit import filter_orders, running_failures
from tableprofile.llm.manifest import fold, manifest, record_digest, siblings_digest
from tableprofile.llm.mixing import mix_documents
from tableprofile.llm.near_duplicates import near_duplicates
from tableprofile.llm.passages import repeated_passages
from tableprofile.llm.personal_data import personal_data
from tableprofile.llm.quality import judge_documents
from tableprofile.llm.training_order import write_in_training_order
from tableprofile.llm.vector_links import vector_links
from tableprofile.llm.vector_search import is_finite, top_k
from tableprofile.session import new_work_dir
from tableprofile.streaming.jobs import arrivals_of


def _read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{table}.parquet")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, on components in steps of 1/1024."""
    rows = _read(spark, tables_dir, "embeddings").where(is_finite(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("long"))
    vectors = rows.select(F.col("vec_id").cast("long").alias("id"), steps.alias("vector"))
    found = top_k(vectors, vectors.where("id % 100 = 0"))
    return found.withColumnRenamed("id", "vec_id")


def ordered_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token files in a shuffled training order, with the place of every sequence."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = docs.select("doc_id", bpe.encode("text", bpe.prepare(docs, vocabulary_path())).alias("ids"))
    return write_in_training_order(tokens, new_work_dir(spark, "shards"), end_token=50256, vocabulary_size=50257)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 or more words that an earlier document has as well."""
    return repeated_passages(_read(spark, tables_dir, "documents"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label with a cosine of at least 0.98, grouped."""
    return vector_links(_read(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = language.identify("text", language.learn(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("p")).select("doc_id", "held_out", "p.*")


def mixing_columns() -> dict[str, Column]:
    """Source, language, and topic: how a text is laid out stands in for what it is about."""
    lines = F.size(F.split("text", "\n"))
    topic = (F.when(F.col("text").contains(" | "), "tables").when(F.col("text").rlike(r"(?m)^[^a-z]{200}"), "notices")
             .when(lines * 200 > F.length("text"), "lists").otherwise("prose"))
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's chance in a mix where small sources, languages and topics gain, and whether it was drawn."""
    mixed = mix_documents(_read(spark, tables_dir, "documents"), mixing_columns())
    return mixed.select("doc_id", "mix_source", "mix_lang", "mix_topic", "tokens", "probability", "chosen")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), read them back and digest what was read.

    Rows of one conversation follow each other by turn, then role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    nodes = (conversations.withColumn("node", F.row_number().over(order))
             .select(F.col("conv_id").alias("tree"), "node", (F.col("node") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")))
    out = (chat.format_conversations(nodes).withColumn("turns", chat.read_turns(F.col("formatted")))
           .withColumn("answers", chat.read_loss(F.col("formatted"), F.col("loss"))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return out.select(F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
                      F.sha2(turns, 256).alias("turns_sha256"), F.length("answers").cast("long").alias("loss_chars"),
                      F.sha2("answers", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles are at least 85% alike, grouped."""
    return near_duplicates(_read(spark, tables_dir, "documents"), width=3, percent=85)


def judged(docs: DataFrame, tables_dir: str) -> DataFrame:
    """Judge documents; good ones are labelled as of high quality and not toxic."""
    labels = _read(docs.sparkSession, tables_dir, "labels")
    good = labels.select("doc_id", ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("int").alias("good"))
    return judge_documents(docs, good, {"host": F.col("source"), "path": F.col("lang")})


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from its text and from the site it comes from."""
    return judged(_read(spark, tables_dir, "documents"), tables_dir)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level BPE of every document and back: number and digest of the ids, digest of the decoded text."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    tables = bpe.prepare(docs, vocabulary_path())
    ids = docs.select("doc_id", bpe.encode("text", tables).alias("ids"))
    both = ids.select("doc_id", "ids", bpe.decode("ids", tables).alias("decoded"))
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of what is certain, and all spans."""
    found = personal_data(_read(spark, tables_dir, "documents"))
    certain = F.filter("spans", lambda s: s["certain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("certain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("certain", certain).select(
        "doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(F.col("certain")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def proved_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Merkle manifest of all documents, and which of them no longer match it.

    To show that it notices, one document in seven is checked as if its ``n_chars`` had grown by 1.
    """
    docs = _read(spark, tables_dir, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0

    def leaf(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    rows = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                       F.when(altered, leaf(F.col("n_chars") + 1)).alias("altered"))
    proved = manifest(rows, keep=["altered"])
    folded = fold(F.coalesce("altered", "leaf"), F.col("path"))
    return (proved.select("doc_id", "leaf", "subroot", "root", siblings_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def document_filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove in each of their orders, per language, and what that costs in good documents."""
    source = arrivals_of(tables_dir, "documents")
    labels = _read(spark, tables_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    counters = running_failures(spark, source, labels, new_work_dir(spark, "filter-audit"),
                                buckets=spark.read.parquet(source).count() // 256 + 1, files_per_batch=4)
    return filter_orders(counters)
