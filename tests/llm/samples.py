"""Small invented tables with the odd rows that real ones have."""

import random

SYLLABLES = "th er in on an re ed ti es or st en at to nt ha nd ou ea ng".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3]))) for _ in range(n)]


def documents(seed: int = 1, n: int = 120) -> list[tuple]:
    """(doc_id, text, source): copies, near copies, shared lines, one long text and odd ones."""
    rng = random.Random(seed)
    shared = [" ".join(words(rng, 9)) for _ in range(4)]
    rows = []
    for i in range(n):
        lines = [" ".join(words(rng, rng.randrange(1, 30))) for _ in range(rng.randrange(1, 9))]
        if i % 3 == 0:
            lines.insert(rng.randrange(len(lines) + 1), "  " + rng.choice(shared).upper() + "\t")
        rows.append((i, "\n".join(lines), f"s{min(4, i % 9)}"))
    for i in range(n, n + 20):
        text = rows[rng.randrange(5)][1]
        rows.append((i, text if i % 2 else text.replace("th", "TH", 1) + " coda", "s0"))
    rows += [
        (n + 20, None, None),
        (n + 21, "", "s1"),
        (n + 22, " \t\n\x0b ", None),
        (n + 23, "one", "s1"),
        (n + 24, "\n\n" + shared[0] + "\n" + shared[0] + "\n", "s2"),
        (n + 25, " ".join(words(rng, 6000)), "s2"),
        (n + 26, "x" * 3000 + " Été \U0001f600<|endoftext|>don't", "\U0001f600"),
        (None, shared[1], "s3"),
        (7, rows[7][1], rows[7][2]),
    ]
    rng.shuffle(rows)
    return rows


def frame(spark, rows: list[tuple], schema: str = "doc_id long, text string, source string"):
    """The rows in several partitions, with an extra column whose name clashes with results."""
    from pyspark.sql import functions as F

    return spark.createDataFrame(rows, schema).repartition(3).withColumn("Size", F.lit("other"))
