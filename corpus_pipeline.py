"""Raw documents to token ids for training: language, common lines, near copies, benchmarks, pieces.

Each stage takes (spark, docs, root) and works on all that the one before it kept. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import language_id
from ludex.llm.decontamination import find_benchmark_passages
from ludex.llm.line_dedup import drop_common_lines
from ludex.llm.near_duplicates import near_duplicates
from ludex.llm.pieces import encode_pieces, read_model
from ludex.sources.intermediate import saved

# The shortest benchmark items for which documents are dropped.
MIN_ITEM_WORDS = 5


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ids are not in `dropped`. Rows without an id stay."""
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those in no language that the labels name."""
    model = language_id.train(docs)
    keep: list[str | Column] = [F.struct(*docs.columns).alias("row")]
    return language_id.identify(docs, model, keep).where("accepted").select("row.*")


def remove_common_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take the lines that many documents share out of all of them."""
    cleaned = drop_common_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicates(docs).where("component_id <> doc_id"))


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a whole shorter one.

    Items of fewer than MIN_ITEM_WORDS words are left out: clean documents hold them as well.
    """
    benchmark = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = find_benchmark_passages(docs, benchmark, min_item_words=MIN_ITEM_WORDS)
    return _without(docs, found.where("n_hit > 0"))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return encode_pieces(docs, read_model()).select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids")


STAGES = [
    ("language", identify_languages),
    ("lines", remove_common_lines),
    ("near_copies", keep_one_of_near_copies),
    ("benchmarks", remove_benchmark_documents),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the documents of a folder, each written and read again."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, root))
    return docs
