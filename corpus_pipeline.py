"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame that is
written as Parquet and read again as the next stage's documents. Run it with

    corpus_pipeline.run(spark, tables_dir)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import jobs, line_dedup, packing, simhash
from courtside.session import stage
from courtside.sources.tables import read_table


def _aside(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, where an operator's results cannot clash with them."""
    return docs.select("doc_id", "text", F.struct("doc_id", *[f"`{c}`" for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest"))


def _restored(df: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that ``_aside`` was given."""
    return df.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"_rest.`{c}`").alias(c) for c in columns])


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a number for each row, as ids may repeat or be null, and the number's column.

    They are written, so that every scan sees the same numbers.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    return stage(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents"), row


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    scored = jobs.toxicity_scores(spark, _aside(docs), tables_dir)
    return _restored(scored.where("predicted = 0"), docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that earlier ones hold; n_chars follows the text."""
    kept = _restored(line_dedup.dedupe_lines(_aside(docs)), docs.columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: that of smallest id, or one without an id if none has any."""
    rows, row = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows, doc_id=row).select(F.col("doc_id").alias(row), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return rows.join(first, row, "left_semi").select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    rows, row = _numbered(docs)
    taken = jobs.document_mix(spark, rows, tables_dir, row).where("copies > 0").select(row, F.col("copies").alias("_copies"))
    times = F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_time")
    return rows.join(taken, row).select(*docs.columns, times).drop("_time")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences; see ``packing.pack_sequences``."""
    return packing.pack_sequences(docs, jobs.vocabulary(), jobs.CAPACITY)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each result written to the shared checkpoint folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
