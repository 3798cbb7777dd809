"""Silver validation, momentum, feature text, outcome, narrative and roster lookup on small built rows."""

import datetime as dt

from pyspark.sql import functions as F

from courtside.operators import games as G
from courtside.sources.schemas import GAMES_RAW

LANDED = dt.datetime(2024, 3, 10, 12, 0, 0)


def raw(spark, rows):
    full = [r + (None,) * (8 - len(r)) + ("history/f.json", LANDED) if len(r) < 10 else r for r in rows]
    return spark.createDataFrame(full, GAMES_RAW)


GOLDEN = [
    ("g1", "2024-03-01T19:00:00", "Owls", "Foxes", 100, 90, "Ada"),
    ("g2", "2024-03-02T19:00:00", "Foxes", "Owls", 95, 130, "Cy"),
    ("g3", "2024-03-03T19:00:00", "Owls", "Elks", 111, 111, "Bo"),
    ("g4", "2024-03-04T19:00:00", "Owls", "Foxes", 121, 99, "Ada"),
    ("g5", "2024-03-04T19:00:00", "Owls", "Elks", 90, 104, "Bo"),
    ("g6", "2024-03-06T19:00:00", "Owls", "Foxes", None, 101, "Ada"),
    ("g7", "2024-03-07T19:00:00", "Foxes", "Elks", 102, 100, None),
    ("g8", "2024-03-08T19:00:00", "Elks", "Owls", None, 97, "Di"),
]


def test_momentum_and_sentence_golden_rows(spark):
    gold = {r["game_id"]: r for r in G.gold_features(G.silver_games(raw(spark, GOLDEN))).collect()}
    expected = {"g1": 100.0, "g2": 95.0, "g3": 105.5, "g4": 332 / 3, "g5": 322 / 3, "g6": 105.5, "g7": 98.5, "g8": None}
    for gid, m in expected.items():
        got = gold[gid]["momentum_score"]
        assert (got is None and m is None) or abs(got - m) < 1e-9, gid
    assert gold["g4"]["ai_feature_text"] == (
        "As of 2024-03-04T19:00:00, the Owls are showing a momentum score of 110.7. Key historical performer: Ada"
    )
    assert gold["g5"]["ai_feature_text"].endswith("momentum score of 107.3. Key historical performer: Bo")
    assert gold["g6"]["ai_feature_text"].endswith("momentum score of 105.5. Key historical performer: Ada")
    assert gold["g7"]["ai_feature_text"] is None
    assert gold["g8"]["ai_feature_text"] is None


def test_outcome_tie_goes_to_away_and_nulls_stay_null(spark):
    out = {r["game_id"]: r for r in G.game_outcome(G.silver_games(raw(spark, GOLDEN))).collect()}
    assert (out["g3"]["winner"], out["g3"]["loser"], out["g3"]["margin"], out["g3"]["is_tie"]) == ("Elks", "Owls", 0, True)
    assert (out["g2"]["winner"], out["g2"]["margin"]) == ("Owls", 35)
    assert out["g6"]["winner"] is None and out["g6"]["margin"] is None and out["g6"]["is_tie"] is None


def test_validation_reasons_and_time_formats(spark):
    rows = [
        ("ok1", "2024-03-01T19:00:00Z", "A", "B", 1, 2),
        ("ok2", " 2024-03-01T19:00:00+00:00 ", "A", "B", 1, 2),
        ("ok3", "2024-03-01T19:00:00.000000", "A", "B", 1, 2),
        ("ok4", "2024-03-01T19:00:00.5", "A", "B", None, 2),
        ("t1", "TBD", "A", "B", 1, 2),
        ("t2", "", "A", "B", 1, 2),
        ("t3", "2025-04-31T10:00:00", "A", "B", 1, 2),
        ("t4", "01/03/2024 19:00", "A", "B", 1, 2),
        ("t5", "2024-03-01T19:00:00+05:00", "A", "B", 1, 2),
        ("  ", "2024-03-01T19:00:00", "A", "B", 1, 2),
        ("s1", "2024-03-01T19:00:00", " A", "A ", 1, 2),
        ("n1", "2024-03-01T19:00:00", "A", "B", -1, 2),
        ("m1", None, None, "B", -1, 2),
    ]
    silver, quarantine = G.validate_silver_games(raw(spark, rows))
    assert sorted(r["game_id"] for r in silver.collect()) == ["ok1", "ok2", "ok3", "ok4"]
    times = {r["game_id"]: r["event_time"] for r in silver.collect()}
    assert times["ok4"] - times["ok1"] == dt.timedelta(milliseconds=500)
    reasons = {r["game_id"]: r["reasons"] for r in quarantine.collect()}
    assert reasons["t1"] == ["bad_time"] and reasons["t3"] == ["bad_time"] and reasons["t5"] == ["bad_time"]
    assert reasons[""] == ["null_game_id"]
    assert reasons["s1"] == ["same_team"]
    assert reasons["n1"] == ["negative_score"]
    assert reasons["m1"] == ["bad_time", "null_team", "negative_score"]


def test_latest_landing_wins_and_exact_copies_collapse(spark):
    early, late = dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 5)
    rows = [
        ("g1", "2024-03-01T19:00:00", "A", "B", 1, 2, "X", "s", "f1", early),
        ("g1", "2024-03-01T19:00:00", "A", "B", 1, 2, "X", "s", "f1", early),
        (" g1", "2024-03-01T19:00:00", "A", "B", 3, 2, "Y", "s", "f2", late),
        ("G1", "2024-03-01T19:00:00", "A", "B", 9, 9, "Z", "s", "f3", early),
    ]
    silver = {r["game_id"]: r for r in G.silver_games(spark.createDataFrame(rows, GAMES_RAW)).collect()}
    assert set(silver) == {"g1", "G1"}
    assert (silver["g1"]["home_score"], silver["g1"]["key_performer"]) == (3, "Y")


def test_narrative_and_roster_pick_depend_only_on_seed_and_game(spark):
    games = G.silver_games(raw(spark, GOLDEN))
    a = {r["game_id"]: r["narrative"] for r in G.match_narrative(games, seed=3).collect()}
    b = {r["game_id"]: r["narrative"] for r in G.match_narrative(games.repartition(5), seed=3).collect()}
    assert a == b and "g6" not in a
    assert a["g3"] in {
        "A dominant performance by Elks, winning by 0 points.",
        "A nail-biter at the buzzer! Elks secured the win in the final seconds.",
        "Despite a late surge from the Owls, Elks held their lead.",
    }
    rosters = spark.createDataFrame(
        [("Owls", [" Ada ", None, "Bo"], LANDED), ("Elks", [], LANDED)], "team string, players array<string>, updated_at timestamp"
    )
    picks = {r["game_id"]: r["player"] for r in G.roster_lookup(games, rosters, seed=3).collect()}
    assert picks["g1"] in {"Ada", "Bo"} and picks["g8"] == "Unknown Player" and picks["g2"] == "Unknown Player"
    status = {r["game_id"]: r["status"] for r in G.key_performer_check(games, rosters).collect()}
    assert status["g1"] == "in_roster" and status["g7"] == "missing" and status["g8"] == "no_roster"


def test_lineage_metadata_names_source_columns(spark):
    gold = G.with_lineage_metadata(G.gold_features(G.silver_games(raw(spark, GOLDEN))))
    meta = gold.schema["momentum_score"].metadata["lineage"]
    assert meta["table"] == "games_raw" and "home_score" in meta["columns"]
    lineage = G.lineage(gold, "run-1").where(F.col("game_id") == "g1").first()
    assert lineage["source_file"] == "history/f.json" and lineage["run_id"] == "run-1"


def test_momentum_carries_over_months_of_any_length(spark):
    """One team with most games spreads over its months; sparse months reach back over several."""
    import datetime as dt
    import random

    from courtside.operators.games import rolling_momentum

    rng = random.Random(1)
    start = dt.datetime(2025, 1, 1)
    rows = [(f"a{i:03d}", "Owls", start + dt.timedelta(hours=rng.randrange(9000)), rng.choice([None, 80, 91, 104])) for i in range(200)]
    rows += [(f"b{i:03d}", "Elks", start + dt.timedelta(days=40 * i), rng.choice([None, 80, 91])) for i in range(12)]
    rows += [(f"c{i}", None, start, 90 + i) for i in range(3)]
    games = spark.createDataFrame(rows, "game_id string, home_team string, event_time timestamp, home_score long").repartition(3)
    for n in (1, 3, 5):
        expected = {}
        for team in ("Owls", "Elks", None):
            played = sorted((t, g, s) for g, h, t, s in rows if h == team)
            for i, (_, g, _) in enumerate(played):
                known = [s for _, _, s in played[max(0, i - n + 1) : i + 1] if s is not None]
                expected[g] = sum(known) / len(known) if known else None
        for by_month in (True, False):
            found = rolling_momentum(games, n=n, by_month=by_month).collect()
            assert {r["game_id"]: r["momentum_score"] for r in found} == expected
