"""Published tables that catch up equal tables built anew (all games and messages are made up for the tests)."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from courtside.operators import events as E
from courtside.operators import games as G
from courtside.operators import catch_up as C
from courtside.plans import viewers as W
from courtside.sources.schemas import GAMES_RAW, PLAYBACK_MESSAGES, VECTOR_INDEX

T0 = dt.datetime(2026, 1, 1, 12)
CUTOFF = T0 + dt.timedelta(days=30)


def game(gid, day, home, away, score, landed_day):
    played, landed = T0 + dt.timedelta(days=day), T0 + dt.timedelta(days=landed_day)
    return (gid, played.isoformat(), home, away, score, 90, "Ada", "s", f"file{landed_day}", landed)


GAMES = [
    *[game(f"g{i}", 5 * i, "Owls" if i % 3 else "Elks", "Bears", 100 + i, 5 * i + 1) for i in range(5)],
    game("g1", 5, "Elks", "Bears", 50, 31),  # corrected: another home team
    game("late", 7, "Owls", "Bears", 10, 32),
    game("new", 33, "Owls", "Elks", 120, 34),
    game("bad", 33, "Owls", "Owls", 120, 34),
]


def message(offset, event, session, gid, minute, logged_day, user=1):
    at = T0 + dt.timedelta(minutes=minute)
    value = {"event_id": event, "event_type": "play", "session_id": session, "user_id": user, "game_id": gid, "timestamp": at.isoformat()}
    return ("topic", 0, offset, T0 + dt.timedelta(days=logged_day, seconds=offset), gid, json.dumps(value))


MESSAGES = [
    message(0, 1, "s1", "g0", 0, 0),
    message(1, 2, "s1", "g0", 50, 0),
    message(2, 3, "s2", " late", 0, 1),
    message(3, 4, "s3", "unknown", 1440, 1),
    ("topic", 0, 4, T0, None, "no object"),
    message(5, 5, "s1", "g0", 25, 31),  # joins two sessions
    message(6, 1, "s9", "g0", 0, 31),  # a repeated event
    message(7, 6, "s4", "new", 47_000, 33),
    ("topic", 0, 8, CUTOFF + dt.timedelta(days=3), None, None),
]


def tables(spark):
    return spark.createDataFrame(GAMES, GAMES_RAW), spark.createDataFrame(MESSAGES, PLAYBACK_MESSAGES)


def contents(df):
    return sorted(map(repr, df.collect()))


def check_equal_to_full_build(spark, lake):
    raw, messages = tables(spark)
    games, bronze = G.silver_games(raw), E.parse_messages(messages)
    silver = E.silver_viewer_events(bronze, games)
    sessions = E.viewing_sessions(E.sessionize(silver))
    built = {
        "bronze_events": bronze, "silver_games": games, "gold_features": G.gold_features(games), "silver_events": silver,
        "viewing_sessions": sessions,
    }
    for name, want in built.items():
        table = getattr(lake, name)
        assert contents(table.read(spark)) == contents(want.select(*table.schema.names)), name
    index = {r["id"]: r["metadata"]["context"] for r in lake.vector_index.read(spark).collect()}
    assert index == {r["game_id"]: r["ai_feature_text"] for r in G.gold_features(games).collect()}


@pytest.fixture(scope="module")
def earlier(spark, tmp_path_factory):
    """Published tables as of the cutoff."""

    def build():
        lake = C.Lake(str(tmp_path_factory.mktemp("lake")), index_buckets=8)
        games, messages = tables(spark)
        C.catch_up(lake, games.where(F.col("ingested_at") < CUTOFF), messages.where(F.col("kafka_ts") < CUTOFF))
        return lake

    return build


def test_tables_equal_a_full_build_and_a_second_run_writes_nothing(spark, earlier):
    lake = earlier()
    report = {r["table_name"]: tuple(r)[1:] for r in C.catch_up(lake, *tables(spark), F.lit(CUTOFF)).collect()}
    check_equal_to_full_build(spark, lake)
    assert report == {
        "ingest_viewer_events": (5, 9, 4, 0, 0),
        "validate_silver_games": (5, 7, 2, 0, 1),
        "gold_features": (5, 7, 2, 0, 4),  # g1 itself, g3 after it, and g2 and g4 after the late game
        "silver_viewer_events": (4, 6, 2, 0, 1),
        "viewing_sessions": (4, 4, 1, 1, 1),
    }
    names = ["bronze_events", "silver_games", "gold_features", "silver_events", "viewing_sessions", "vector_index"]
    before = [getattr(lake, n).pieces(spark) for n in names]
    again = C.catch_up(lake, *tables(spark), F.lit(CUTOFF)).collect()
    assert all(tuple(r)[3:] == (0, 0, 0) and r["rows_before"] == r["rows_after"] for r in again)
    assert before == [getattr(lake, n).pieces(spark) for n in names]


def test_a_run_that_failed_midway_is_repeated(spark, earlier):
    lake = earlier()
    games, messages = tables(spark)
    C.add_messages(lake, messages)
    C.add_games(lake, games)

    def broken():
        raise RuntimeError("the model is down")

    with pytest.raises(Exception):
        C.catch_up(lake, games, messages, F.lit(CUTOFF), embedder=broken)
    C.catch_up(lake, games, messages, F.lit(CUTOFF))
    check_equal_to_full_build(spark, lake)


def test_jobs_over_published_tables_parse_no_message(spark, tmp_path, earlier):
    games, messages = tables(spark)
    games.write.parquet(str(tmp_path / "games_raw.parquet"))
    messages.write.parquet(str(tmp_path / "playback_messages.parquet"))
    lake = earlier()
    C.catch_up(lake, games, messages, F.lit(CUTOFF))
    want = contents(W.watch_time(spark, str(tmp_path)))
    spark.conf.set("spark.courtside.publishedTables", lake.root)
    try:
        job = W.watch_time(spark, "no such folder")
        assert contents(job) == want
        assert "from_json" not in job._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.courtside.publishedTables")


def test_an_upsert_rewrites_only_the_buckets_of_its_ids(spark, tmp_path):
    index = C.Lake(str(tmp_path), index_buckets=32).vector_index

    def records(ids, value):
        return spark.createDataFrame([(i, [value], None, T0, T0) for i in ids], VECTOR_INDEX)

    index.change(records([f"id{i}" for i in range(500)], 1.0))
    first = index.pieces(spark)
    index.change(records(["id1", "id2", "id3", "extra"], 2.0))
    second = index.pieces(spark)
    assert len(first) == 32 and len(first & second) >= 28 and first != second
    found = {r["id"]: r["values"][0] for r in index.read(spark).collect()}
    assert len(found) == 501 and sorted(i for i, v in found.items() if v == 2.0) == ["extra", "id1", "id2", "id3"]


@pytest.mark.parametrize("spread_out", [False, True])
def test_a_first_build_writes_rows_only_where_they_stay(spark, tmp_path, monkeypatch, spread_out):
    def staged(rows, name):
        raise AssertionError(f"{name} were written twice")

    monkeypatch.setattr("courtside.sources.parts.stage", staged)
    lake, (games, messages) = C.Lake(str(tmp_path)), tables(spark)
    C.add_messages(lake, messages.limit(0))
    lake.silver_games.change(G.silver_games(games.limit(0)))
    assert not lake.bronze_events.pieces(spark) and not lake.silver_games.pieces(spark)
    C.add_messages(lake, messages.repartition(8) if spread_out else messages)
    C.add_games(lake, games)
    assert contents(lake.bronze_events.read(spark)) == contents(E.parse_messages(messages))
    assert contents(lake.silver_games.read(spark)) == contents(G.silver_games(games))
