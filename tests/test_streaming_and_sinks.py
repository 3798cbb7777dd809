"""Streams survive restarts without loss or repeats; landing and backfill are idempotent."""

import datetime as dt
import os

from pyspark.sql import functions as F

from courtside.functions.time import utc_timestamp
from courtside.operators.backfill import backfill, monthly_gold, write_monthly
from courtside.operators.games import gold_features, silver_games
from courtside.sources.bronze import bronze_corrupt_records, land_games, read_bronze_games
from courtside.sources.schemas import GAMES_RAW, PLAYBACK_MESSAGES, SCORE_SNAPSHOTS
from courtside.sources.snapshots import read_latest
from courtside.streaming.gold import read_gold_stream_table, start_gold_stream
from courtside.streaming.live_scores import start_scoreboard
from courtside.streaming.viewer_events import read_bronze_events, start_ingest

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _messages(spark, offsets):
    rows = [
        ("topic", 0, o, T0 + dt.timedelta(seconds=o), "g1",
         f'{{"event_id": {o}, "session_id": "s", "game_id": "g1", "timestamp": "2026-01-01T12:00:00Z"}}' if o % 4 else "not json")
        for o in offsets
    ]
    return spark.createDataFrame(rows, PLAYBACK_MESSAGES)


def test_viewer_event_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _messages(spark, range(0, 10)).write.parquet(os.path.join(src, "part1"))
    args = (spark, src + "/*", f"{out}/bronze", f"{out}/quarantine", f"{out}/checkpoint")
    start_ingest(*args).awaitTermination()
    _messages(spark, range(10, 20)).write.parquet(os.path.join(src, "part2"))
    start_ingest(*args).awaitTermination()
    start_ingest(*args).awaitTermination()
    bronze = read_bronze_events(spark, f"{out}/bronze")
    assert sorted(r["kafka_offset"] for r in bronze.collect()) == list(range(20))
    assert spark.read.parquet(f"{out}/quarantine").count() == 5


def test_malformed_messages_are_quarantined_without_holding_a_batch_in_memory(spark, tmp_path, monkeypatch):
    def held(self, *level):
        raise AssertionError("a batch is held in memory")

    monkeypatch.setattr(type(spark.range(1)), "persist", held)
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _messages(spark, range(10)).write.parquet(src)
    start_ingest(spark, src, f"{out}/bronze", f"{out}/quarantine", f"{out}/checkpoint").awaitTermination()
    bronze, quarantine = (read_bronze_events(spark, f"{out}/{x}") for x in ("bronze", "quarantine"))
    assert bronze.columns == quarantine.columns and bronze.count() == 10
    assert sorted(map(repr, quarantine.collect())) == sorted(map(repr, bronze.where("reason is not null").collect()))
    assert sorted(r["kafka_offset"] for r in quarantine.collect()) == [0, 4, 8]


def test_scoreboard_keeps_newest_poll_whatever_the_arrival_order(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")

    def poll(seq, minute, h, a, recv):
        return ("g1", seq, T0 + dt.timedelta(minutes=minute), T0 + dt.timedelta(minutes=recv), "live", 1, "10:00", h, a, "feed")

    spark.createDataFrame([poll(1, 0, 0, 0, 1), poll(3, 4, 9, 7, 5)], SCORE_SNAPSHOTS).write.parquet(f"{src}/a")
    args = (spark, src + "/*", f"{out}/board", f"{out}/checkpoint")
    start_scoreboard(*args).awaitTermination()
    spark.createDataFrame([poll(2, 2, 5, 5, 60), poll(4, 6, None, 8, 61)], SCORE_SNAPSHOTS).write.parquet(f"{src}/b")
    start_scoreboard(*args).awaitTermination()
    board = read_latest(spark, f"{out}/board").collect()
    assert [(r["seq"], r["home_score"], r["away_score"]) for r in board] == [(3, 9, 7)]


def _game(gid, day, home, away, hs, landed_day, performer="P"):
    return (gid, f"2026-01-{day:02d}T19:00:00", home, away, hs, 90, performer, "s", f"f{landed_day}", T0 + dt.timedelta(days=landed_day))


def test_gold_stream_equals_batch_gold_after_late_and_resent_games(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    first = [_game("a", 1, "Owls", "Elks", 100, 1), _game("b", 3, "Owls", "Elks", 110, 3), _game("c", 5, "Owls", "Elks", 120, 5)]
    second = [_game("late", 2, "Owls", "Elks", 80, 9), _game("b", 3, "Elks", "Owls", 111, 9), _game("d", 6, "Elks", "Owls", 95, 9)]
    spark.createDataFrame(first, GAMES_RAW).write.parquet(f"{src}/1")
    spark.createDataFrame(second, GAMES_RAW).write.parquet(f"{src}/2")
    q = start_gold_stream(spark, src + "/*", f"{out}/landed", f"{out}/gold", f"{out}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = sorted(map(tuple, read_gold_stream_table(spark, f"{out}/gold").collect()))
    batch = gold_features(silver_games(spark.createDataFrame(first + second, GAMES_RAW)))
    want = sorted(map(tuple, batch.select("game_id", "event_time", "home_team", "momentum_score", "ai_feature_text").collect()))
    assert got == want


def test_landing_twice_adds_nothing_and_corrupt_lines_surface(spark, tmp_path):
    store = str(tmp_path / "bronze")
    games = spark.createDataFrame([_game("a", 1, " Owls", "Elks", 100, 1), _game("a", 1, " Owls", "Elks", 100, 1)], GAMES_RAW)
    land_games(spark, games, store)
    land_games(spark, games, store)
    back = read_bronze_games(spark, store)
    assert back.count() == 2 and back.first()["home_team"] == " Owls"
    assert back.first()["ingested_at"] == T0 + dt.timedelta(days=1)
    with open(os.path.join(store, "ingest_date=2026-01-02", "made-up-broken.json"), "w") as f:
        f.write('{"game_id": "x", "home_score": "lots"\n')
    corrupt = bronze_corrupt_records(spark, store).collect()
    assert len(corrupt) == 1 and "lots" in corrupt[0]["_corrupt_record"]


def test_backfill_equals_full_rebuild_in_rewritten_months(spark, tmp_path):
    root = str(tmp_path / "gold")
    rows = [
        ("a", "2025-12-20T19:00:00", "Owls", "Elks", 100, 90, "P", "s", "f", T0 - dt.timedelta(days=10)),
        ("b", "2026-01-10T19:00:00", "Owls", "Elks", 110, 90, "P", "s", "f", T0 + dt.timedelta(days=10)),
        ("c", "2026-02-10T19:00:00", "Owls", "Elks", 120, 90, "P", "s", "f", T0 + dt.timedelta(days=41)),
        ("d", "2026-03-10T19:00:00", "Owls", "Elks", 130, 90, "P", "s", "f", T0 + dt.timedelta(days=69)),
        ("e", "2026-04-10T19:00:00", "Owls", "Elks", 140, 90, "P", "s", "f", T0 + dt.timedelta(days=99)),
        ("b", "2026-01-10T19:00:00", "Owls", "Elks", 50, 90, "P", "s", "f", T0 + dt.timedelta(days=100)),
    ]
    raw = spark.createDataFrame(rows, GAMES_RAW)
    write_monthly(monthly_gold(silver_games(raw.where(F.col("ingested_at") < T0 + dt.timedelta(days=100)))), root)
    start, end = utc_timestamp("2026-01-01T00:00:00"), utc_timestamp("2026-02-01T00:00:00")
    months = sorted(r["month"] for r in backfill(silver_games(raw), root, start, end).collect())
    assert months == ["2026-01", "2026-02", "2026-03"]
    full = {r["game_id"]: r["momentum_score"] for r in monthly_gold(silver_games(raw)).collect()}
    after = {r["game_id"]: r["momentum_score"] for r in spark.read.parquet(root).collect()}
    assert after["b"] == full["b"] and after["c"] == full["c"] and after["d"] == full["d"]
    assert after["e"] == (120 + 130 + 140) / 3
    backfill(silver_games(raw), root, start, end)
    again = {r["game_id"]: r["momentum_score"] for r in spark.read.parquet(root).collect()}
    assert again == after


def test_refresh_stream_embeds_only_new_and_changed_texts(spark, tmp_path):
    from courtside.streaming.vectors import start_refresh_stream

    schema = "game_id string, home_team string, away_team string, momentum_score double, ai_feature_text string, timestamp string, ingested_at timestamp"
    src, out = str(tmp_path / "gold"), str(tmp_path / "index")
    spark.createDataFrame(
        [("a", "Owls", "Elks", 100.0, "text a", "t1", T0), ("b", "Owls", "Elks", 101.0, "text b", "t2", T0), ("c", "Owls", "Elks", 99.0, "", "t3", T0)],
        schema,
    ).write.parquet(f"{src}/1")
    args = (spark, src + "/*", schema, f"{out}/snapshots", f"{out}/checkpoint")
    start_refresh_stream(*args).awaitTermination()
    first = {r["id"]: r for r in read_latest(spark, f"{out}/snapshots").collect()}
    assert set(first) == {"a", "b"}
    spark.createDataFrame(
        [("a", "Owls", "Elks", 105.0, "text a", "t1", T0), ("b", "Owls", "Elks", 101.0, "new words", "t2", T0)], schema
    ).write.parquet(f"{src}/2")
    start_refresh_stream(*args).awaitTermination()
    second = {r["id"]: r for r in read_latest(spark, f"{out}/snapshots").collect()}
    assert second["a"]["values"] == first["a"]["values"] and second["a"]["metadata"]["momentum"] == 105.0
    assert second["b"]["metadata"]["context"] == "new words" and second["b"]["values"] != first["b"]["values"]


def test_heartbeat_messages_stream_format(spark, tmp_path):
    from courtside.streaming.audience import stream_heartbeat_messages, write_stream
    from courtside.streaming.viewer_events import read_messages_stream
    from courtside.streaming.audience import stream_silver_events

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    value = '{"event_id": 1, "event_type": "heartbeat", "session_id": "sé", "region": null, "timestamp": "2026-01-01T12:00:00.250000Z"}'
    spark.createDataFrame([("topic", 0, 0, T0, None, value)], PLAYBACK_MESSAGES).write.parquet(f"{src}/1")
    games = spark.createDataFrame([], "game_id string, event_time timestamp, home_team string, away_team string")
    stream = stream_heartbeat_messages(stream_silver_events(read_messages_stream(spark, src + "/*"), games))
    write_stream(stream, f"{out}/messages", f"{out}/checkpoint").awaitTermination()
    got = spark.read.parquet(f"{out}/messages").first()["message"]
    assert got == '{"event_type": "heartbeat", "session_id": "s\\u00e9", "region": null, "timestamp": "2026-01-01T12:00:00.250000+00:00"}'


def test_streamed_sessions_close_after_the_watermark(spark, tmp_path):
    from courtside.streaming.audience import stream_viewing_sessions, write_stream

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    minutes = [0, 30, 61, 200]
    rows = [(i, "s", "g", T0 + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    spark.createDataFrame(rows, "event_id long, session_id string, game_id string, event_time timestamp").write.parquet(f"{src}/1")
    events = spark.readStream.schema("event_id long, session_id string, game_id string, event_time timestamp").parquet(src + "/*")
    write_stream(stream_viewing_sessions(events, watermark="10 minutes"), f"{out}/s", f"{out}/c").awaitTermination()
    got = sorted((r["events"], r["watch_s"]) for r in spark.read.parquet(f"{out}/s").collect())
    assert got == [(1, 0.0), (2, 1800.0)]


def test_read_json_array_file(spark, tmp_path):
    from courtside.sources.bronze import read_json_array
    from courtside.sources.schemas import GAMES_RAW

    path = tmp_path / "games.json"
    # Two made-up games in the pretty-printed array layout the game simulator writes.
    path.write_text(
        '[\n  {"game_id": "a1", "timestamp": "2026-01-01T19:00:00", "home_team": "Owls", "away_team": "Elks",'
        ' "home_score": 101, "away_score": 99, "key_performer": "Ada", "match_summary": "s"},\n'
        '  {"game_id": "b2", "timestamp": "2026-01-02T19:00:00", "home_team": "Elks", "away_team": "Owls",'
        ' "home_score": 90, "away_score": 95, "key_performer": "Bo", "match_summary": "t"}\n]\n'
    )
    rows = {r["game_id"]: r for r in read_json_array(spark, str(path), GAMES_RAW).collect()}
    assert set(rows) == {"a1", "b2"} and rows["a1"]["home_score"] == 101 and rows["b2"]["source_file"] is None


def test_a_file_delivered_again_on_a_later_day_adds_nothing(spark, tmp_path):
    from courtside.sources.schemas import GAMES_RAW

    store = str(tmp_path / "landed")
    first = _game("a" * 12, 5, "Owls", "Bears", 100, 6)
    again = (*first[:-1], first[-1] + dt.timedelta(days=1))
    for row in (first, again):
        land_games(spark, spark.createDataFrame([row], GAMES_RAW), store)
    assert read_bronze_games(spark, store).count() == 1


def test_a_batch_that_runs_again_gives_the_same_snapshot(spark, tmp_path):
    from courtside.streaming.live_scores import merge_batch
    from courtside.streaming.vectors import GOLD_CHANGE_COLUMNS, refresh_batch

    board, index = str(tmp_path / "board"), str(tmp_path / "index")
    polls = [("g1", s, T0 + dt.timedelta(minutes=s), T0, "live", 1, "10:00", s, s, "feed") for s in (1, 2)]
    types = ["string"] * 3 + ["double", "string", "string", "timestamp"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(GOLD_CHANGE_COLUMNS, types))
    old, new = (("a", "Owls", "Elks", 1.0, text, "t", T0 + dt.timedelta(days=d)) for d, text in enumerate(["old", "new"]))
    for batch, again in ((0, False), (1, False), (1, True), (0, True)):
        merge_batch(spark, spark.createDataFrame([polls[batch]], SCORE_SNAPSHOTS), board, batch)
        refresh_batch(spark, spark.createDataFrame([new, old] if batch else [old], schema), index, batch)
    assert [r["seq"] for r in read_latest(spark, board).collect()] == [2]
    assert [r["seq"] for r in read_latest(spark, board, before_batch=1).collect()] == [1]
    assert [r["metadata"]["context"] for r in read_latest(spark, index).collect()] == ["new"]
    assert [r["metadata"]["context"] for r in read_latest(spark, index, before_batch=1).collect()] == ["old"]


def test_a_table_written_between_two_batches_is_the_newest_until_the_next_one(spark, tmp_path):
    from courtside.sources.snapshots import batch_snapshot_id, write_snapshot

    root = str(tmp_path / "table")

    def newest() -> int:
        return read_latest(spark, root).first()["id"]

    for value, batch in enumerate([None, 0, 1, None, None, 2, None, 10]):
        write_snapshot(spark.range(value, value + 1), root, None if batch is None else batch_snapshot_id(batch))
        assert newest() == value
    assert read_latest(spark, root, before_batch=2).first()["id"] == 4
    assert read_latest(spark, root, before_batch=0).first()["id"] == 0
