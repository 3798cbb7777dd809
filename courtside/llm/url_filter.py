"""Allows or blocks web addresses: by rules for hosts and paths, and by a model where no rule fits.

The model is a set of gradient-boosted trees over what an address looks like:
its length and depth, its share of digits, how evenly its characters are
spread, its parameters, and how often addresses under the same top-level
domain were blocked. It learns from labelled addresses; no page is fetched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.words import lower_ascii, without

#: Labelled addresses that a model learns from, at most.
SAMPLE = 20_000


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def host_of(url: Column) -> Column:
    """The host, A-Z in lower case, with a port or user name if the address has one."""
    return lower_ascii(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0))


def path_of(url: Column) -> Column:
    """The path as it is written, without parameters and fragment."""
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def best_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """(rule, verdict) of the longest rule that fits, null if none does; of equally long ones the last by name.

    The rules are part of the plan, so this is for lists written by hand.
    """
    fits = []
    for r in rules:
        here = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.struct(F.lit(len(r.name)).alias("length"), F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))
        fits.append(F.when(here, found))
    if not fits:
        return F.lit(None).cast("struct<length:int,rule:string,verdict:string>")
    return F.array_max(F.array(*fits))


FEATURES = ["length", "host_length", "hyphens", "depth", "digits", "entropy", "parameters", "domain_length", "blocked_share", "seen"]


def _entropy(text: Column) -> Column:
    """Shannon entropy of the text's characters, in bits."""
    counts = F.transform(
        F.array_distinct(F.split(text, "")), lambda c: F.length(text) - F.length(F.replace(text, c, F.lit("")))
    )
    size = F.length(text)
    bits = F.aggregate(counts, F.lit(0.0), lambda s, n: s + F.when(n > 0, n / size * F.log2(size / n)).otherwise(0.0))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical(df: DataFrame, url: Column) -> DataFrame:
    """``df`` with the features of ``url`` that need no other address, and its top-level domain."""
    text = F.coalesce(url, F.lit(""))
    host, path = host_of(text), path_of(text)
    query = F.regexp_extract(text, r"\?([^#]*)", 1)
    return df.withColumns(
        {
            "length": F.length(text).cast("double"),
            "host_length": F.length(host).cast("double"),
            "hyphens": F.regexp_count(host, F.lit("-")).cast("double"),
            "depth": F.regexp_count(path, F.lit("/[^/]+")).cast("double"),
            "digits": F.regexp_count(text, F.lit("[0-9]")) / F.greatest(F.length(text), F.lit(1)),
            "entropy": _entropy(host),
            "parameters": F.regexp_count(query, F.lit("[^&]+")).cast("double"),
            "domain": F.substring_index(host, ".", -1),
            "domain_length": F.length(F.substring_index(host, ".", -1)).cast("double"),
        }
    )


class Filter:
    """A model fitted by ``fit``: trees, and the share of blocked addresses per top-level domain."""

    def __init__(self, trees, domains: DataFrame | None, usual: float):
        self.trees, self.domains, self.usual = trees, domains, usual

    def features(self, df: DataFrame, url: Column) -> DataFrame:
        from pyspark.ml.feature import VectorAssembler

        # One row for each domain of a bounded sample.
        known = lexical(df, url).join(F.broadcast(self.domains), "domain", "left")
        known = known.fillna({"blocked_share": self.usual, "seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known).drop("domain", *FEATURES)

    def judge(self, df: DataFrame, url: str = "url") -> DataFrame:
        """``df`` with blocked, true where the model expects the address to be blocked."""
        rows = df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"))
        address = F.col("row").getField(url)
        if self.trees is None:
            judged = rows.withColumn("prediction", F.lit(self.usual))
        else:
            judged = self.trees.transform(self.features(rows, address))
        return judged.select("row.*", (F.col("prediction") >= 0.5).alias("blocked"))


def fit(labelled: DataFrame, sample: int = SAMPLE, rounds: int = 20, depth: int = 4, seed: int = 7) -> Filter:
    """A model of ``labelled`` (url, blocked), learned from ``sample`` of its rows at most.

    The rows are drawn by a hash of their address, so every run draws the same
    ones. Half of them tell how often each top-level domain is blocked, the
    other half grow the trees, so no row's own label is among its features.
    With labels of one kind only, every address gets that verdict; with none,
    all are allowed. Rows without a label are ignored.
    """
    from pyspark.ml.classification import GBTClassifier

    spark = labelled.sparkSession
    usable = labelled.where("blocked is not null").select("url", F.col("blocked").cast("double").alias("label"))
    drawn = usable.withColumn("draw", F.xxhash64(F.lit(seed), "url")).orderBy("draw", "url", "label").limit(sample).collect()
    shares = {r["label"] for r in drawn}
    if len(drawn) < 2 or len(shares) < 2:
        return Filter(None, None, max(shares, default=0.0))
    schema = "url string, label double"
    told, grown = (spark.createDataFrame([(r["url"], r["label"]) for r in drawn[i::2]], schema).coalesce(1) for i in range(2))
    usual = sum(r["label"] for r in drawn) / len(drawn)
    counts = lexical(told, F.col("url")).groupBy("domain").agg(F.sum("label").alias("blocked"), F.count("*").alias("n")).collect()
    shares = [(r["domain"], (r["blocked"] + usual) / (r["n"] + 1), float(r["n"])) for r in counts]
    domains = spark.createDataFrame(shares, "domain string, blocked_share double, seen double").coalesce(1)
    found = Filter(None, domains, usual)
    if grown.agg(F.count_distinct("label")).first()[0] < 2:
        return Filter(None, None, float(round(usual)))
    rows = found.features(grown, F.col("url")).coalesce(1).cache()
    trees = GBTClassifier(maxIter=rounds, maxDepth=depth, seed=seed, cacheNodeIds=False)
    found.trees = trees.fit(rows)
    rows.unpersist()
    return found


def filter_urls(pages: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None, url: str = "url") -> DataFrame:
    """``pages`` with host, path, rule (the one that decides, or null) and verdict, allow or block.

    Where no rule fits, a model decides that has learned from ``labelled``
    (url, blocked) or, without it, from the addresses that the rules decide. An
    address that is null or has no ``://`` has an empty host and path, which no
    rule fits. Repeated rows stay, an empty table gives an empty result, and
    columns of ``pages`` with the names of results are replaced.
    """
    address = F.col(f"`{url}`")
    split = without(pages, "host", "path", "rule", "verdict").withColumns({"host": host_of(address), "path": path_of(address)})
    ruled = split.withColumn("_ruled", best_rule(rules, F.col("host"), F.col("path")))
    if labelled is None:
        decided = F.col("_ruled.verdict")
        labelled = ruled.where(decided.isNotNull()).select(address.alias("url"), (decided == "block").alias("blocked"))
    judged = fit(labelled).judge(ruled, url)
    verdict = F.coalesce("_ruled.verdict", F.when(F.col("blocked"), "block").otherwise("allow"))
    return judged.withColumns({"rule": F.col("_ruled.rule"), "verdict": verdict}).drop("_ruled", "blocked")
