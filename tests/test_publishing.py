"""What the indexing, answering and publishing jobs write, on a small folder of tables made up for the tests."""

import datetime as dt

import pytest

from courtside.operators.retrieval import build_prompts
from courtside.plans import games as G
from courtside.plans import vectors as V
from courtside.sources.schemas import GAMES_RAW, VECTOR_INDEX
from courtside.sources.snapshots import read_latest

T0 = dt.datetime(2026, 1, 1, 12)
RAW = [
    ("g1", "2026-01-01T19:00:00", "Owls ", "Elks", 100, 90, "Ada", "s", "f1", T0),
    ("g2", "2026-01-02T19:00:00", "Owls", "Elks", 111, 90, "Bo", "s", "f1", T0),
    ("g3", "2026-01-03T19:00:00", "Elks", "Owls", 80, 90, None, "s", "f2", T0),
    ("g4", "TBD", "Elks", "Elks", -1, 90, "Cy", "s", "f2", T0),
]
TEXTS = {
    "g1": "As of 2026-01-01T19:00:00, the Owls are showing a momentum score of 100.0. Key historical performer: Ada",
    "g2": "As of 2026-01-02T19:00:00, the Owls are showing a momentum score of 105.5. Key historical performer: Bo",
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(RAW, GAMES_RAW).write.parquet(f"{root}/games_raw.parquet")
    old = [("g1", [1.0] * 64, ("Owls", "Elks", 99.0, TEXTS["g1"], "2026-01-01T19:00:00"), T0, T0), ("x", [2.0] * 64, None, T0, T0)]
    spark.createDataFrame(old, VECTOR_INDEX).write.parquet(f"{root}/vector_index.parquet")
    return root


@pytest.fixture
def picky():
    """Builds an embedder that refuses texts about Bo."""

    def build():
        def embed(texts):
            if any("Bo" in t for t in texts):
                raise ValueError("no Bo")
            return [[float(len(t))] * 64 for t in texts]

        return embed

    return build


def test_indexing_skips_counts_and_upserts(spark, tables, tmp_path, picky):
    report = {}
    index = V.index_features(spark, tables, picky, str(tmp_path), report).collect()
    assert report == {"read": 3, "skipped": 1, "failed": 1, "written": 1}
    assert {r["id"]: r["values"][0] for r in index} == {"g1": float(len(TEXTS["g1"])), "x": 2.0}
    (new,) = (r for r in index if r["id"] == "g1")
    assert tuple(new["metadata"]) == ("Owls", "Elks", 100.0, TEXTS["g1"], "2026-01-01T19:00:00") and new["event_time"] == T0
    assert [tuple(r) for r in V.indexing_counts(spark, tables, picky).collect()] == [(3, 1, 1, 1)]
    (failed,) = V.split_failures(spark, tables, picky).collect()
    assert failed["game_id"] == "g2" and "no Bo" in failed["error"]


def test_refresh_keeps_vectors_of_unchanged_texts(spark, tables, tmp_path):
    V.apply_refresh(spark, tables, str(tmp_path))
    index = {r["id"]: r for r in read_latest(spark, str(tmp_path)).collect()}
    assert set(index) == {"g1", "g2", "x"} and index["g1"]["values"] == [1.0] * 64
    assert index["g1"]["metadata"]["momentum"] == 100.0 and index["g2"]["metadata"]["context"] == TEXTS["g2"]


def test_published_games_and_features(spark, tables, tmp_path):
    silver, bad, gold = (str(tmp_path / name) for name in ("silver", "bad", "gold"))
    counts = G.publish_silver_games(spark, tables, silver, bad)
    assert counts == {"read": 4, "valid": 3, "quarantined": 1, "deduplicated": 0}
    assert [r["reasons"] for r in spark.read.parquet(bad).collect()] == [["bad_time", "same_team", "negative_score"]]
    G.publish_gold_features(spark, tables, gold)
    written = spark.read.parquet(gold)
    assert {r["game_id"]: r["ai_feature_text"] for r in written.collect()} == TEXTS | {"g3": None}
    assert written.schema["momentum_score"].metadata["lineage"]["columns"] == ["home_team", "timestamp", "game_id", "home_score"]
    G.publish_team_stats(spark, tables, gold)
    assert {r["team"]: r["games"] for r in spark.read.parquet(gold).collect()} == {"Owls": 3, "Elks": 3}


def test_written_tables_read_back(spark, tables, tmp_path):
    gold = str(tmp_path / "gold")
    for _ in range(2):  # writing again replaces the table
        back = G.write_gold(spark, tables, gold)
    assert sorted(map(repr, back.collect())) == sorted(map(repr, G.gold_features(spark, tables).collect()))
    bronze = str(tmp_path / "bronze")
    for times in (1, 2):  # landing again appends
        landed = G.write_bronze(spark, tables, bronze)
        assert sorted(map(repr, landed.collect())) == sorted(map(repr, spark.createDataFrame(RAW * times, GAMES_RAW).collect()))


def test_prompt_holds_instruction_context_and_question(spark):
    asked = spark.createDataFrame([("- Owls (Momentum: 1.0): won", "Who won?"), ("", "?"), (None, "?")], "context string, question string")
    prompts = [r["prompt"] for r in build_prompts(asked, "Use the context.").collect()]
    assert prompts == [
        "Use the context.\n\nContext:\n- Owls (Momentum: 1.0): won\n\nQuestion: Who won?\n\nAnswer:",
        "Use the context.\n\nContext:\n\n\nQuestion: ?\n\nAnswer:",
        None,
    ]


def test_power_ratings_equal_least_squares(spark, tables):
    import numpy as np

    from courtside.operators.stats import team_power_ratings

    rng = np.random.default_rng(3)
    teams = ["A", "B", "C", "D", "E"]
    rows = [(*rng.choice(teams, 2, replace=False).tolist(), int(rng.integers(80, 120)), int(rng.integers(80, 120))) for _ in range(60)]
    x = np.array([[(t == h) - (t == a) for t in teams] + [1] for h, a, _, _ in rows] + [[1] * 5 + [0]], float)
    want = np.linalg.lstsq(x, np.array([h - a for _, _, h, a in rows] + [0.0]), rcond=None)[0]
    games = spark.createDataFrame(rows, "home_team string, away_team string, home_score long, away_score long")
    found = {r["team"]: r for r in team_power_ratings(games).collect()}
    assert np.allclose([found[t]["rating"] for t in teams] + [found["A"]["home_advantage"]], want, atol=1e-9)
