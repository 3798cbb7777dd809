"""Jobs over the vector index, search requests and Gold sentences."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.vectors import all_finite, is_valid_vector
from courtside.operators import inference as I
from courtside.operators import retrieval as RT
from courtside.operators import vectors as V
from courtside.operators.search_metrics import compare_metrics
from courtside.plans.common import games, gold, vector_index
from courtside.session import work_dir
from courtside.sources.schemas import VECTOR_INDEX
from courtside.sources.snapshots import write_snapshot
from courtside.sources.tables import read_table

SEARCH_CELLS = 32


def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "search_requests")


def embedding_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each request's stored query embedding can or cannot be used."""
    return V.embedding_failures(_requests(spark, tables_dir))


def vector_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` records nearest the first request with a valid query vector."""
    req = _requests(spark, tables_dir).where(is_valid_vector(F.col("query_vector")))
    first = req.agg(F.min_by("query_vector", "request_id").alias("q")).first()["q"]
    if first is None:
        return spark.createDataFrame([], "rank int, id string, score double, metadata " + VECTOR_INDEX["metadata"].dataType.simpleString())
    return V.top_k(vector_index(spark, tables_dir), list(first), k)


def similarity_join(spark: SparkSession, tables_dir: str, dim: int = V.DIM) -> DataFrame:
    """Exact k nearest records per request (k from the request, else 3)."""
    index = vector_index(spark, tables_dir)
    return V.similarity_join(_requests(spark, tables_dir), index, SEARCH_CELLS, dim=dim)


def filtered_similarity_search(spark: SparkSession, tables_dir: str, dim: int = V.DIM) -> DataFrame:
    """Exact k nearest records per request among the request's filtered team."""
    index = vector_index(spark, tables_dir)
    return V.similarity_join(_requests(spark, tables_dir), index, SEARCH_CELLS, team_filter=True, dim=dim)


def approx_similarity_join(spark: SparkSession, tables_dir: str, probes: int = 8, dim: int = V.DIM) -> DataFrame:
    """Approximate k nearest records per request, searching only the ``probes`` best cells."""
    index = vector_index(spark, tables_dir)
    return V.similarity_join(_requests(spark, tables_dir), index, SEARCH_CELLS, probes=probes, exact=False, dim=dim)


def compare_search_metrics(spark: SparkSession, tables_dir: str, k: int = 3, dim: int = V.DIM) -> DataFrame:
    """The nearest records of every request under three metrics, and whether they concern a team it names.

    ``operators.search_metrics.relevant_share`` sums the result up per metric.
    """
    return compare_metrics(_requests(spark, tables_dir), vector_index(spark, tables_dir), k, dim, SEARCH_CELLS)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str, threshold: float = 0.999, dim: int = V.DIM) -> DataFrame:
    """Pairs of records with near-identical vectors."""
    return V.near_duplicate_pairs(vector_index(spark, tables_dir), threshold, dim=dim)


def vector_clusters(spark: SparkSession, tables_dir: str, k: int = 32, seed: int = 17) -> DataFrame:
    """k-means cells of the unit vectors: cell and distance to its centre per record."""
    return V.kmeans_cells(V.valid_index(vector_index(spark, tables_dir)), k=k, seed=seed, max_iter=50)[0]


def publish_vector_clusters(spark: SparkSession, tables_dir: str, path: str, k: int = 32, seed: int = 17) -> None:
    """Write the cell assignments and the centres side table."""
    assigned, centres = V.kmeans_cells(V.valid_index(vector_index(spark, tables_dir)), k=k, seed=seed, max_iter=50)
    assigned.write.mode("overwrite").parquet(f"{path}/assignments")
    V.centres_table(spark, centres).write.mode("overwrite").parquet(f"{path}/centres")


def vector_index_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-team health report of the vector store."""
    return V.index_health(vector_index(spark, tables_dir), games(spark, tables_dir))


def stale_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index ids to prune and why."""
    return V.stale_vectors(vector_index(spark, tables_dir), gold(spark, tables_dir))


def freshness_sla(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly lag from source change to vector write."""
    return V.freshness_sla(vector_index(spark, tables_dir))


def embeddable(g: DataFrame) -> DataFrame:
    """Gold rows with text to embed: not null and not empty (spaces only are kept)."""
    return g.where(F.col("ai_feature_text").isNotNull() & (F.length("ai_feature_text") > 0))


def _materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def embed_text(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Embed every non-empty Gold sentence; a failure gives a null vector and an error for that row."""
    texts = embeddable(gold(spark, tables_dir)).select("game_id", "ai_feature_text")
    out = I.embed_text(texts, "ai_feature_text", embedder)
    return _materialize(spark, out, "embed-text").select("game_id", "vector", "error")


def index_features(
    spark: SparkSession, tables_dir: str, embedder=None, snapshot_root: str | None = None, report: dict | None = None
) -> DataFrame:
    """Embed Gold sentences and upsert them into a new snapshot of the vector index.

    Rows with null or empty text are skipped, failed embeddings are kept out
    and counted, and the index read is never overwritten. ``report``, when
    given, receives the read, skipped, failed and written counts.
    """
    g = gold(spark, tables_dir)
    run_time = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    text_ok = F.col("ai_feature_text").isNotNull() & (F.length("ai_feature_text") > 0)
    cols = ["game_id", "home_team", "away_team", "momentum_score", "ai_feature_text", "timestamp", "ingested_at"]
    embedded = _materialize(spark, I.embed_text(g.where(text_ok).select(*cols), "ai_feature_text", embedder), "index-embed")
    ok = embedded.where(F.col("vector").isNotNull())
    records = V.records_from_embedded(ok, F.to_timestamp(F.lit(run_time.isoformat() + "+00:00")))
    new_index = V.upsert(vector_index(spark, tables_dir), records)
    root = snapshot_root or work_dir(spark, "vector-index")
    path = write_snapshot(new_index, root)
    if report is not None:
        report.update(V.indexing_counts(g, embedded).first().asDict())
    return spark.read.schema(VECTOR_INDEX).parquet(path)


def refresh_actions(g: DataFrame, index: DataFrame) -> DataFrame:
    """Per embeddable Gold game: new, changed, metadata_only or unchanged against the index."""
    return V.refresh_actions_of(g, index)


def refresh_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a refresh would do per Gold game: embed anew, reuse the vector, or leave it."""
    return refresh_actions(gold(spark, tables_dir), vector_index(spark, tables_dir)).select(
        F.col("game_id").alias("id"), "action"
    )


def apply_refresh(spark: SparkSession, tables_dir: str, snapshot_root: str, embedder=None) -> str:
    """Embed only new and changed texts, reuse stored vectors for metadata-only changes, write a snapshot."""
    g = gold(spark, tables_dir)
    index = vector_index(spark, tables_dir)
    acts = refresh_actions(g, index)
    run_time = F.current_timestamp()
    todo = acts.where(F.col("action").isin("new", "changed")).drop("action")
    embedded = _materialize(spark, I.embed_text(todo, "ai_feature_text", embedder), "refresh-embed")
    fresh = V.records_from_embedded(embedded.where(F.col("vector").isNotNull()), run_time)
    reuse = (
        acts.where(F.col("action") == "metadata_only")
        .join(index.select(F.col("id").alias("game_id"), F.col("values").alias("vector")), "game_id")
    )
    reused = V.records_from_embedded(reuse, run_time)
    new_index = V.upsert(index, fresh.unionByName(reused))
    return write_snapshot(new_index, snapshot_root)


def answer_questions(
    spark: SparkSession, tables_dir: str, generator=None, k: int = 3, dim: int = V.DIM, **settings: float
) -> DataFrame:
    """Answer every logged question from its 3 nearest index records; ``settings`` go to ``generate_answers``."""
    requests = _requests(spark, tables_dir)
    index = vector_index(spark, tables_dir)
    q = F.col("query_vector")
    bad = q.isNull() | (F.size(q) != dim) | ~all_finite(q)
    fixed_k = requests.withColumn("top_k", F.lit(k))
    matches = V.attach_metadata(V.similarity_join(fixed_k, index, SEARCH_CELLS, default_k=k, dim=dim), index)
    lines = matches.select("request_id", "rank", RT.context_line(F.col("metadata")).alias("line"))
    ctx = RT.assemble_context(lines)
    base = requests.select("request_id", "question", bad.alias("bad")).join(ctx, "request_id", "left")
    base = base.select(
        "request_id",
        "question",
        F.when(F.col("bad"), F.lit(None).cast("string")).otherwise(F.coalesce("context", F.lit(""))).alias("context"),
        "bad",
    )
    prompts = RT.build_prompts(base)
    answered = I.generate_answers(prompts, generator, **settings)
    return answered.select(
        "request_id",
        "question",
        "context",
        "prompt",
        "answer",
        F.when(F.col("bad"), F.lit("bad_query_vector")).otherwise(F.col("error_gen")).alias("error"),
    )


def filter_embeddable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows whose sentence is neither null nor empty (text of only spaces is kept)."""
    return embeddable(gold(spark, tables_dir))


def _embedded_gold(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    cols = ["game_id", "home_team", "away_team", "momentum_score", "ai_feature_text", "timestamp", "ingested_at"]
    texts = embeddable(gold(spark, tables_dir)).select(*cols)
    return _materialize(spark, I.embed_text(texts, "ai_feature_text", embedder), "embedded-gold")


def split_failures(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Gold rows whose embedding failed, with the error (the successful rows are the other half)."""
    return I.split_failures(_embedded_gold(spark, tables_dir, embedder))[1].select("game_id", "error")


def vector_records(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Index records (id, values, metadata, event_time, indexed_at) built from embedded Gold rows."""
    ok = I.split_failures(_embedded_gold(spark, tables_dir, embedder))[0]
    return V.records_from_embedded(ok, F.current_timestamp())


def indexing_counts(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Gold rows read, skipped for missing text, failed to embed and written, as one row."""
    return V.indexing_counts(gold(spark, tables_dir), _embedded_gold(spark, tables_dir, embedder))


def embed_queries(spark: SparkSession, tables_dir: str, embedder=None) -> DataFrame:
    """Every logged question embedded with the index's model; any failure stops the job."""
    return I.embed_queries(_requests(spark, tables_dir).select("request_id", "question"), "question", embedder)


def _contexts(spark: SparkSession, tables_dir: str, k: int = 3, dim: int = V.DIM) -> DataFrame:
    index = vector_index(spark, tables_dir)
    fixed_k = _requests(spark, tables_dir).withColumn("top_k", F.lit(k))
    matches = V.attach_metadata(V.similarity_join(fixed_k, index, SEARCH_CELLS, default_k=k, dim=dim), index)
    return RT.assemble_context(matches.select("request_id", "rank", RT.context_line(F.col("metadata")).alias("line")))


def assemble_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, its 3 nearest records as context lines in rank order ('' when none)."""
    req = _requests(spark, tables_dir).select("request_id")
    return req.join(_contexts(spark, tables_dir), "request_id", "left").select(
        "request_id", F.coalesce("context", F.lit("")).alias("context")
    )


def _prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _requests(spark, tables_dir).select("request_id", "question").join(assemble_context(spark, tables_dir), "request_id")
    return RT.build_prompts(base)


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the prompt: instruction, its context, the question and an answer cue."""
    return _prompts(spark, tables_dir).select("request_id", "prompt")


def generate_answers(spark: SparkSession, tables_dir: str, generator=None) -> DataFrame:
    """Per request, the generator's answer to its prompt, or a null answer and the error."""
    out = I.generate_answers(_prompts(spark, tables_dir), generator)
    return out.select("request_id", "answer", F.col("error_gen").alias("error"))
