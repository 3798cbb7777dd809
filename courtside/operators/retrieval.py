"""Retrieval-augmented answering: matches -> context -> prompt -> answer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import render

DEFAULT_INSTRUCTION = (
    "You are a sports analyst. Answer the question using only the context below. "
    "If the context does not hold the data needed, say that the data is lacking."
)


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def context_line(metadata: Column) -> Column:
    """``- {team} (Momentum: {momentum}): {context}``; momentum unrounded, null fields empty."""
    return F.concat(
        F.lit("- "), _text(metadata["team"]), F.lit(" (Momentum: "), _text(metadata["momentum"]),
        F.lit("): "), _text(metadata["context"]),
    )


def assemble_context(matches: DataFrame) -> DataFrame:
    """One context per request: its match lines in rank order, joined by newlines.

    Each request has at most k matches, so the per-request list is bounded.
    """
    lines = matches.groupBy("request_id").agg(F.collect_list(F.struct("rank", "line")).alias("lines"))
    return lines.select(
        "request_id",
        F.array_join(F.transform(F.array_sort("lines"), lambda x: x["line"]), "\n").alias("context"),
    )


def build_prompts(df: DataFrame, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """Instruction, context, question and an output cue, in that order."""
    prompt = render(instruction, "\n\nContext:\n", F.col("context"), "\n\nQuestion: ", F.col("question"), "\n\nAnswer:")
    return df.withColumn("prompt", prompt)


def answer(
    questions: DataFrame,
    index: DataFrame,
    embedder=None,
    generator=None,
    k: int = 3,
    instruction: str = DEFAULT_INSTRUCTION,
    **settings: float,
) -> DataFrame:
    """Answer a table of ``(request_id, question)``: embed, retrieve k records, build context and prompt, generate.

    Questions are embedded with the index's model and a failure stops the
    job; generation failures stay on their rows. One output row per question.
    ``settings`` are those of ``generate_answers``.
    """
    from courtside.operators.inference import embed_queries, generate_answers
    from courtside.operators.vectors import attach_metadata, similarity_join

    embedded = embed_queries(questions.select("request_id", "question"), "question", embedder)
    requests = embedded.select("request_id", "query_vector", F.lit(k).alias("top_k"), F.lit(None).cast("string").alias("team_filter"))
    matches = attach_metadata(similarity_join(requests, index, default_k=k), index)
    ctx = assemble_context(matches.select("request_id", "rank", context_line(F.col("metadata")).alias("line")))
    base = questions.select("request_id", "question").join(ctx, "request_id", "left")
    base = base.withColumn("context", F.coalesce("context", F.lit("")))
    answered = generate_answers(build_prompts(base, instruction), generator, **settings)
    return answered.select("request_id", "question", "context", "prompt", "answer", F.col("error_gen").alias("error"))
