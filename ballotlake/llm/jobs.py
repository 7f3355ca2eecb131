"""Jobs over the corpus tables under a root folder, with production parameters.

Each returns a digest of its operator's full result: one row per document, piece
or conversation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.decontamination import contamination
from ballotlake.llm.fingerprints import compare_with_edits
from ballotlake.llm.lattice import near_copies
from ballotlake.llm.line_dedup import drop_repeated_lines
from ballotlake.llm.near_duplicates import similar_documents
from ballotlake.llm.packing import pack_documents
from ballotlake.llm.pii import KINDS, find_personal_data, train_pii
from ballotlake.llm.quality import train_quality
from ballotlake.llm.token_store import read_token_store, write_token_store
from ballotlake.llm.tokens import default_tokenizer
from ballotlake.session import job_folder


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, those dropped because an earlier document holds them, and a digest of the text left."""
    kept = drop_repeated_lines(documents(spark, root).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of each document: its tokens' place in sequences of 1024."""
    return pack_documents(documents(spark, root), default_tokenizer())


def token_store(spark: SparkSession, root: str) -> DataFrame:
    """Write the ids of all documents to a store and read each document back through its index."""
    path = job_folder(spark, "token_store")
    write_token_store(documents(spark, root), path, default_tokenizer())
    return read_token_store(spark, path, with_ids=False).drop("ids")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those inside passages of the benchmark, and whether they are too many."""
    report = contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
    return report.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its class of similar texts and its text's links to different ones."""
    return similar_documents(documents(spark, root))


def fingerprint_edits(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint, that of an edited copy, and its likeness to the copy and to the next document."""
    return compare_with_edits(documents(spark, root)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its quality score.  A third of the documents, by their id, is held out from training."""
    docs = documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), train_quality(docs, labels).score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its e-mail and IP addresses, card and phone numbers, as counts and as spans."""
    docs = documents(spark, root).select("doc_id", "text")
    found = find_personal_data(docs, train_pii(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def embedding_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: its links to near copies of the same label, the smallest id they lead to, and whether it is that one."""
    found = near_copies(spark.read.parquet(f"{root}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
