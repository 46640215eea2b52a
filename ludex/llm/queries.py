"""Corpus operators applied to the tables of a folder, with the result columns of each report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm import language_id
from ludex.llm.collocations import collocations
from ludex.llm.decontamination import find_benchmark_passages
from ludex.llm.embedding_dedup import near_duplicate_vectors
from ludex.llm.license_scan import scan_licenses
from ludex.llm.line_dedup import drop_common_lines
from ludex.llm.near_duplicates import near_duplicates
from ludex.llm.pieces import decode_pieces, encode_pieces, read_model
from ludex.llm.secrets import PATTERNS, find_secrets
from ludex.llm.sharding import shard_by_bytes
from ludex.llm.substring_dedup import drop_repeated_passages
from ludex.llm.token_alignment import align_tokens, count_links, read_vocabulary
from ludex.llm.warc import archive_round_trip


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents say nearly the same, as one component for each group."""
    return near_duplicates(_table(spark, root, "documents"))


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses as shared by many, and a digest of what stays."""
    cleaned = drop_common_lines(_table(spark, root, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain passages of benchmark items, and how many words of them."""
    found = find_benchmark_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, balanced by bytes."""
    placed = shard_by_bytes(_table(spark, root, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where credentials stand in every document, by kind."""
    found = find_secrets(_table(spark, root, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    base = of(*(kind for kind, *_ in PATTERNS))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has, and where they were."""
    return drop_repeated_passages(_table(spark, root, "documents"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings of a label are nearly the same, and which one of each group to keep."""
    return near_duplicate_vectors(_table(spark, root, "embeddings"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """What the WARC archives of all pages say about each of them."""
    return archive_round_trip(_table(spark, root, "pages"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece ids of every document, and a digest of the text that they spell."""
    model = read_model()
    encoded = encode_pieces(_table(spark, root, "documents"), model)
    # Whole rows go through the decoder, so repeated and missing ids need no join.
    decoded = decode_pieces(encoded.select(F.struct("doc_id", "ids").alias("row"), "ids"), model, id_col="row")
    return decoded.select("row.doc_id", F.size("row.ids").cast("long").alias("n_pieces"), "row.ids", F.sha2("text", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    found = language_id.identify(docs, model, ["doc_id", held_out.alias("held_out")])
    return found.select("doc_id", "held_out", "lang_pred", "score")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    aligned = align_tokens(_table(spark, root, "documents"), read_vocabulary(), read_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    documents = aligned.documents.select("row", "doc_id", F.col("n_first").alias("n_a"), F.col("n_second").alias("n_b"), "n_groups", digest)
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return documents.join(count_links(aligned), "row").select(*columns)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licences and rights every document mentions, and where its fixed phrases stand."""
    found = scan_licenses(_table(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("places.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of two and three words that hold together most strongly in each language."""
    return collocations(_table(spark, root, "documents"))
