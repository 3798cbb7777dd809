"""Batch inference with pluggable models on the executors.

A model is supplied as a picklable factory: a zero-argument callable that
builds the model once per task. An embedder maps a list of texts to a list
of vectors; a generator maps a list of prompts to a list of answers. Calls
are made in bounded batches inside ``mapInPandas``; a batch that fails is
retried row by row so one bad row loses only itself.

The default models are offline stand-ins that make the dataflow testable
without network access: signed feature hashing for embeddings (Weinberger
et al., 2009) and an extractive generator that answers with the best
context line. They say nothing about answer quality.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from courtside.session import ship_package

_TOKEN = re.compile(r"\w+", re.UNICODE)


class HashingEmbedder:
    """Signed feature hashing of lower-cased word tokens into ``dim`` whole counts."""

    def __init__(self, dim: int = 64):
        self.dim = dim

    def _vector(self, text: str) -> list[float]:
        v = [0.0] * self.dim
        for token in _TOKEN.findall(text.lower()):
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
            v[h % self.dim] += 1.0 if (h >> 31) & 1 == 0 else -1.0
        return v

    def __call__(self, texts: list[str]) -> list[list[float]]:
        return [self._vector(t) for t in texts]


class ExtractiveGenerator:
    """Answers with the context line sharing most words with the question, cut to the request's ``max_tokens``."""

    def __call__(self, prompts: list[dict]) -> list[str]:
        out = []
        for p in prompts:
            lines = [ln for ln in (p.get("context") or "").split("\n") if ln.strip()]
            if not lines:
                out.append("I don't have enough data to answer that.")
                continue
            words = set(_TOKEN.findall((p.get("question") or "").lower()))
            best = max(lines, key=lambda ln: len(words & set(_TOKEN.findall(ln.lower()))))
            out.append(" ".join(best.lstrip("- ").split()[: p.get("max_tokens")]))
        return out


def default_embedder(dim: int = 64) -> Callable[[], HashingEmbedder]:
    return lambda: HashingEmbedder(dim)


def default_generator() -> Callable[[], ExtractiveGenerator]:
    return ExtractiveGenerator


def _check_vectors(vectors, n: int, dim: int) -> list:
    if vectors is None or len(vectors) != n:
        raise ValueError(f"model returned {0 if vectors is None else len(vectors)} vectors for {n} texts")
    return list(vectors)


def _embed_batch(model, texts: list[str], dim: int) -> tuple[list, list]:
    try:
        vectors = _check_vectors(model(texts), len(texts), dim)
    except Exception:
        vectors = None
    if vectors is not None:
        return _validate_each(vectors, dim)
    results, errors = [], []
    for t in texts:
        try:
            v = _check_vectors(model([t]), 1, dim)[0]
            r, e = _validate_each([v], dim)
            results.append(r[0])
            errors.append(e[0])
        except Exception as exc:
            results.append(None)
            errors.append(f"{type(exc).__name__}: {exc}" or "model call failed")
    return results, errors


def _validate_each(vectors: list, dim: int) -> tuple[list, list]:
    results, errors = [], []
    for v in vectors:
        if v is None:
            results.append(None)
            errors.append("model returned no vector")
        elif len(v) != dim:
            results.append(None)
            errors.append(f"model returned {len(v)} numbers, expected {dim}")
        else:
            results.append([float(x) for x in v])
            errors.append(None)
    return results, errors


def embed_text(
    df: DataFrame,
    text: str,
    embedder: Callable[[], Callable] | None = None,
    dim: int = 64,
    batch_size: int = 256,
    out: str = "vector",
) -> DataFrame:
    """Add ``out`` (``array<float>``, null on failure) and ``error`` by calling the model per batch.

    The call happens on the executors; materialise the result before using
    it twice, or the model runs again.
    """
    factory = embedder or default_embedder(dim)
    ship_package(df.sparkSession)
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(out, T.ArrayType(T.FloatType())), T.StructField("error", T.StringType())]
    )

    def run(batches: Iterator):
        model = factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start : start + batch_size].copy()
                texts = [str(t) for t in chunk[text].tolist()]
                vectors, errors = _embed_batch(model, texts, dim)
                chunk[out] = vectors
                chunk["error"] = errors
                yield chunk

    return df.mapInPandas(run, schema)


def generate_answers(
    df: DataFrame,
    generator: Callable[[], Callable] | None = None,
    batch_size: int = 32,
    prompt: str = "prompt",
    max_tokens: int = 512,
    temperature: float = 0.3,
    top_p: float = 0.9,
) -> DataFrame:
    """Add ``answer`` and ``error_gen``; a failed request gets a null answer and the job goes on.

    Each request that the generator gets holds the row's columns and the
    settings ``max_tokens``, ``temperature`` and ``top_p``. Rows whose prompt
    is null are passed through without a call.
    """
    settings = {"max_tokens": max_tokens, "temperature": temperature, "top_p": top_p}
    factory = generator or default_generator()
    ship_package(df.sparkSession)
    schema = T.StructType(
        list(df.schema.fields) + [T.StructField("answer", T.StringType()), T.StructField("error_gen", T.StringType())]
    )

    def call(model, rows: list[dict]) -> tuple[list, list]:
        try:
            answers = model(rows)
            if len(answers) != len(rows):
                raise ValueError("generator returned a different number of answers")
            return list(answers), [None if a is not None else "no answer" for a in answers]
        except Exception:
            answers, errors = [], []
            for r in rows:
                try:
                    answers.append(model([r])[0])
                    errors.append(None if answers[-1] is not None else "no answer")
                except Exception as exc:
                    answers.append(None)
                    errors.append(f"{type(exc).__name__}: {exc}")
            return answers, errors

    def run(batches: Iterator):
        model = factory()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start : start + batch_size].copy()
                answers = [None] * len(chunk)
                errors = [None] * len(chunk)
                todo = [i for i, p in enumerate(chunk[prompt].tolist()) if p is not None]
                if todo:
                    rows = [chunk.iloc[i].to_dict() | settings for i in todo]
                    got, errs = call(model, rows)
                    for i, a, e in zip(todo, got, errs):
                        answers[i] = a
                        errors[i] = e
                chunk["answer"] = answers
                chunk["error_gen"] = errors
                yield chunk

    return df.mapInPandas(run, schema)


class EmbeddingFailed(RuntimeError):
    """Raised by ``embed_queries`` when a question cannot be embedded."""


def split_failures(embedded: DataFrame, out: str = "vector") -> tuple[DataFrame, DataFrame]:
    """(rows with a vector, rows whose embedding failed); materialise ``embedded`` first."""
    from pyspark.sql import functions as F

    ok = embedded.where(F.col(out).isNotNull())
    failed = embedded.where(F.col(out).isNull())
    return ok, failed


def embed_queries(
    df: DataFrame, text: str, embedder: Callable[[], Callable] | None = None, dim: int = 64, out: str = "query_vector"
) -> DataFrame:
    """Embed questions with the same model as the index, failing the job on any failure.

    Unlike ``embed_text``, a question that cannot be embedded is an error for
    the caller, not a row to skip.
    """
    factory = embedder or default_embedder(dim)
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.ArrayType(T.FloatType()))])

    def run(batches: Iterator):
        model = factory()
        for pdf in batches:
            if len(pdf) == 0:
                continue
            vectors = model([str(t) for t in pdf[text].tolist()])
            if vectors is None or len(vectors) != len(pdf) or any(v is None or len(v) != dim for v in vectors):
                raise EmbeddingFailed("the model did not return one vector of the expected length per question")
            chunk = pdf.copy()
            chunk[out] = [[float(x) for x in v] for v in vectors]
            yield chunk

    return df.mapInPandas(run, schema)
