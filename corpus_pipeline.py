"""From raw documents to packed training sequences, in stages that are each written before the next.

``STAGES`` lists them as (name, function).  A function takes the session, the documents that
the stage before it kept, and the folder with the other tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotlake.llm.decontamination import remove_contaminated
from ballotlake.llm.line_dedup import drop_repeated_lines
from ballotlake.llm.near_duplicates import keep_one_per_class
from ballotlake.llm.packing import pack_documents
from ballotlake.llm.quality import train_quality
from ballotlake.llm.tokens import default_tokenizer
from ballotlake.session import materialize


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the classifier, trained on all labelled ones, takes for bad."""
    model = train_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(model.score(F.col("text")) >= 0.5)


def drop_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that an earlier document holds too."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast("long"))
    return kept.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each class of similar texts."""
    return keep_one_per_class(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents with too much benchmark text."""
    return remove_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the tokens of the documents left, with their ids, in sequences of 1024."""
    return pack_documents(docs, default_tokenizer(), keep_ids=True)


STAGES = [
    ("quality", keep_good), ("line_dedup", drop_lines), ("near_duplicates", drop_near_duplicates), ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
