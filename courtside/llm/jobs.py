"""The operators of this package applied to the platform's text and vector tables.

Each job takes the session and a folder of Parquet tables and reads the whole
table it names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    chat,
    line_dedup,
    mixing,
    packing,
    simhash,
    suffix_tree,
    token_counts,
    toxicity,
    url_filter,
    vector_dedup,
    vector_search,
)
from courtside.llm.words import remainder
from courtside.sources.tables import read_table

#: Longest training sequence, in tokens.
CAPACITY = 2048
#: Which hosts and paths may be crawled.
URL_RULES = [
    url_filter.Rule("block", "net"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
]


def vocabulary() -> str:
    """The tokenizer file that the jobs use, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a training sequence."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    counted = token_counts.token_counts(docs, vocabulary())
    return counted.select("doc_id", size, "n_tokens", (F.col("n_tokens") > CAPACITY).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` with held_out, score and predicted; a quarter of the documents is never learned from."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = remainder(F.col("doc_id"), 4) == 2
    network = toxicity.fit(docs, labels.where(~held_out))
    scored = docs.withColumns({"held_out": held_out, "score": toxicity.toxicity(network, spark, F.col("text"))})
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return toxicity_scores(spark, docs, tables_dir).select("doc_id", "held_out", "score", "predicted")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated lines does to each document: lines, dropped lines and a digest of the rest."""
    kept = line_dedup.dedupe_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return kept.select("doc_id", "n_lines", "n_dropped", digest)


def training_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged conversations as training text, without snapshots that longer logs continue."""
    return chat.format_conversations(read_table(spark, tables_dir, "conversations"))


def document_mix(spark: SparkSession, docs: DataFrame, tables_dir: str, *kept: str) -> DataFrame:
    """The mix of ``docs`` by source, with the columns ``kept`` but without texts.

    Documents labelled of low quality are drawn half as soon.
    """
    sizes = docs.select("doc_id", "source", *kept, mixing.word_count(F.col("text")).alias("size"))
    low = read_table(spark, tables_dir, "labels").where("quality = 0").select("doc_id").distinct()
    weighed = sizes.join(low.withColumn("_weight", F.lit(0.5)), "doc_id", "left")
    return mixing.mix_sources(weighed, F.col("size"), F.coalesce("_weight", F.lit(1.0))).drop("_weight")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed to their target weights."""
    mixed = document_mix(spark, read_table(spark, tables_dir, "documents"), tables_dir)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-identical embeddings within each label."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return vector_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents' tokens packed into training sequences."""
    return packing.pack_sequences(read_table(spark, tables_dir, "documents"), vocabulary(), CAPACITY)


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a language model learned from six sevenths of them."""
    held_out = remainder(F.col("doc_id"), 7) == 2
    return suffix_tree.text_log_probabilities(read_table(spark, tables_dir, "documents"), held_out)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by their address: by rule, or as the addresses that rules decide suggest."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
