"""Batch model calls: failures stay on their own rows and never fail the job."""

import sys

from pyspark import cloudpickle

from courtside.operators import inference as I

# The stand-in models below live in this test module, which the Python
# workers cannot import; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def flaky_embedder():
    """Fails any batch holding the word 'boom'; returns a short vector for 'short'."""

    def embed(texts):
        if any("boom" in t for t in texts):
            raise RuntimeError("model unavailable")
        return [[1.0] * (3 if "short" in t else 64) for t in texts]

    return embed


def picky_generator():
    def generate(prompts):
        if any("fail" in p["question"] for p in prompts):
            raise ValueError("refused")
        return ["ok: " + p["question"] for p in prompts]

    return generate


def test_embed_failures_are_per_row(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "boom", "short", "b c"])], "id int, text string")
    out = {r["id"]: r for r in I.embed_text(df, "text", flaky_embedder, batch_size=4).collect()}
    assert out[0]["vector"] is not None and len(out[0]["vector"]) == 64 and out[0]["error"] is None
    assert out[1]["vector"] is None and "model unavailable" in out[1]["error"]
    assert out[2]["vector"] is None and "expected 64" in out[2]["error"]
    assert out[3]["vector"] is not None


def test_hashing_embedder_is_deterministic():
    e = I.HashingEmbedder(64)
    assert e(["Owls win"]) == e(["owls WIN"]) and len(e(["x"])[0]) == 64


def test_generation_failure_gives_null_answer(spark):
    df = spark.createDataFrame(
        [(1, "q1", "ctx", "p"), (2, "fail me", "ctx", "p"), (3, "q3", None, None)],
        "request_id long, question string, context string, prompt string",
    )
    out = {r["request_id"]: r for r in I.generate_answers(df, picky_generator).collect()}
    assert out[1]["answer"] == "ok: q1" and out[1]["error_gen"] is None
    assert out[2]["answer"] is None and "refused" in out[2]["error_gen"]
    assert out[3]["answer"] is None and out[3]["error_gen"] is None


def silent_generator():
    return lambda rows: [None for _ in rows]


def test_a_generator_without_an_answer_has_failed(spark):
    df = spark.createDataFrame([(1, "q", "c", "p")], "request_id long, question string, context string, prompt string")
    row = I.generate_answers(df, silent_generator).first()
    assert row["answer"] is None and row["error_gen"]


def test_query_embedding_fails_fast(spark):
    import pytest

    df = spark.createDataFrame([(1, "fine"), (2, "boom")], "request_id long, question string")
    with pytest.raises(Exception, match="EmbeddingFailed|model unavailable"):
        I.embed_queries(df, "question", flaky_embedder).collect()
    ok = I.embed_queries(df.where("request_id = 1"), "question", flaky_embedder).collect()
    assert len(ok[0]["query_vector"]) == 64


def test_answer_from_question_text(spark):
    import datetime as dt

    from courtside.operators.retrieval import answer
    from courtside.sources.schemas import VECTOR_INDEX

    emb = I.HashingEmbedder(64)
    texts = {"a": "Owls beat Elks at home", "b": "Foxes lost again", "c": "Owls win streak continues"}
    t0 = dt.datetime(2026, 1, 1)
    index = spark.createDataFrame(
        [(i, emb([t])[0], ("Owls", "Elks", 101.5, t, "ts"), t0, t0) for i, t in texts.items()], VECTOR_INDEX
    )
    questions = spark.createDataFrame([(1, "How are the Owls doing?"), (2, "zzz")], "request_id long, question string")
    out = {r["request_id"]: r for r in answer(questions, index, k=2).collect()}
    assert set(out) == {1, 2}
    assert out[1]["context"].count("\n") == 1 and "(Momentum: 101.5)" in out[1]["context"]
    assert out[1]["answer"] and out[1]["error"] is None


def test_empty_index_keeps_every_question_with_empty_context(spark):
    from courtside.operators.retrieval import answer
    from courtside.sources.schemas import VECTOR_INDEX

    index = spark.createDataFrame([], VECTOR_INDEX)
    questions = spark.createDataFrame([(1, "Who won?"), (2, "")], "request_id long, question string")
    out = {r["request_id"]: r for r in answer(questions, index).collect()}
    assert set(out) == {1, 2} and out[1]["context"] == "" and out[1]["answer"]


def test_generation_settings_reach_the_generator(spark):
    from courtside.operators.inference import generate_answers

    def generator():
        return lambda requests: [f"{r['max_tokens']} {r['temperature']} {r['top_p']}" for r in requests]

    prompts = spark.createDataFrame([("made-up prompt",)], "prompt string")
    assert generate_answers(prompts, generator).first()["answer"] == "512 0.3 0.9"
    assert generate_answers(prompts, generator, max_tokens=7, temperature=0.0, top_p=1.0).first()["answer"] == "7 0.0 1.0"
