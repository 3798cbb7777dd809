"""Sessions and scored events leave the stream once, whole and only when nothing can change them."""

import datetime as dt
import json
import random

from courtside.operators.events import dedupe_events, parse_messages
from courtside.operators.live import events_with_live_score, usable_snapshots
from courtside.sources.schemas import PLAYBACK_MESSAGES, SCORE_SNAPSHOTS
from courtside.streaming.live_events import read_live_events, start_live_events
from courtside.streaming.watch_time import read_watch_time, start_watch_time

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _message(offset, arrived, event_id, session, minute, game="g1"):
    """A made-up playback message."""
    value = {"event_id": event_id, "session_id": session, "game_id": game, "timestamp": _at(minute).isoformat()}
    return ("topic", 0, offset, _at(arrived), game, json.dumps(value))


def _poll(seq, minute, arrived, home, game="g1"):
    return (game, seq, _at(minute), _at(arrived), "live", 1, "10:00", home, 0, "feed")


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(path)


def _sessions(df):
    return sorted((r["session_id"], (r["start_time"] - T0).seconds // 60, r["watch_s"] / 60) for r in df.collect())


def test_sessions_are_published_once_after_they_closed(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")

    def run(name, rows):
        _land(spark, rows, PLAYBACK_MESSAGES, f"{src}/{name}")
        start_watch_time(spark, src + "/*", out).awaitTermination()  # a new query each time, as after a stop
        return _sessions(read_watch_time(spark, out))

    assert run("1", [_message(0, 0, 1, "a", 0), _message(1, 5, 2, "a", 5), _message(2, 5, 3, "b", 4)]) == []
    # Exactly 30 minutes later session a goes on; a repeat of event 3 with another time does not count.
    assert run("2", [_message(3, 35, 4, "a", 35), _message(4, 35, 3, "b", 30)]) == []
    # The watermark is now at minute 50: b ended more than 30 minutes before it, a did not.
    assert run("3", [_message(5, 60, 5, "c", 60)]) == [("b", 4, 0.0)]
    # Event 6 is behind the watermark and lost; event 7 starts a second session of a.
    done = run("4", [_message(6, 90, 6, "b", 10), _message(7, 90, 7, "a", 90)])
    assert done == [("a", 0, 35.0), ("b", 4, 0.0)]
    every = _sessions(read_watch_time(spark, out, ended=True))
    assert every == [("a", 0, 35.0), ("a", 90, 0.0), ("b", 4, 0.0), ("c", 60, 0.0)]


def test_a_device_clock_ahead_of_time_closes_no_other_session(spark, tmp_path):
    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    _land(spark, [_message(0, 0, 1, "a", 0), _message(1, 0, 2, "wrong-clock", 600)], PLAYBACK_MESSAGES, f"{src}/1")
    start_watch_time(spark, src + "/*", out).awaitTermination()
    _land(spark, [_message(2, 10, 3, "a", 10)], PLAYBACK_MESSAGES, f"{src}/2")
    start_watch_time(spark, src + "/*", out).awaitTermination()
    assert _sessions(read_watch_time(spark, out, ended=True)) == [("a", 0, 10.0), ("wrong-clock", 600, 0.0)]


def test_scored_events_equal_the_batch_join_however_the_streams_are_cut(spark, tmp_path):
    rng = random.Random(4)
    messages, polls = [], []
    for i in range(120):
        arrived = i * 2
        minute = max(0, arrived - rng.choice([0, 0, 1, 5, 9]))
        messages.append(_message(i, arrived, i, f"s{i % 7}", minute, rng.choice(["g1", "g2", "unpolled"])))
    for seq in range(1, 60):
        arrived = seq * 4
        game = "g2" if seq < 8 else "g1"  # polls of g2 stop early, so its events use an old one
        polls.append(_poll(seq, arrived - rng.choice([0, 3, 8]), arrived, seq, game))

    src, out = str(tmp_path / "src"), str(tmp_path / "out")
    published = []
    for part in range(4):
        _land(spark, messages[part * 30 : part * 30 + 30], PLAYBACK_MESSAGES, f"{src}/messages/{part}")
        _land(spark, polls[part * 15 : part * 15 + 15], SCORE_SNAPSHOTS, f"{src}/polls/{part}")
        start_live_events(spark, f"{src}/messages/*", f"{src}/polls/*", out).awaitTermination()
        published.append(set(map(tuple, read_live_events(spark, out).collect())))
    assert all(a <= b for a, b in zip(published, published[1:])) and 0 < len(published[1]) < len(published[3])

    events = dedupe_events(parse_messages(spark.createDataFrame(messages, PLAYBACK_MESSAGES)))
    usable = usable_snapshots(spark.createDataFrame(polls, SCORE_SNAPSHOTS))
    want = sorted(map(str, events_with_live_score(events, usable).collect()))
    assert sorted(map(str, read_live_events(spark, out, ended=True).collect())) == want
