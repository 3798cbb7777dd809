"""Message parsing, Silver events and sessionising on small built messages (made up for the tests)."""

import datetime as dt

from courtside.operators import events as E
from courtside.sources.schemas import PLAYBACK_MESSAGES

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def msg(value, offset, partition=0, ts=T0):
    return ("playback", partition, offset, ts, None, value)


def ev(eid, session="s1", game="g1", t="2026-01-01T12:00:00+00:00", kind="heartbeat", user=7):
    parts = [f'"event_id": {eid}', f'"event_type": "{kind}"', f'"session_id": "{session}"', f'"user_id": {user}',
             f'"game_id": "{game}"', '"region": "EU"', '"device": "tv"', '"position_s": 1', '"bitrate_kbps": 900',
             '"client_ip": "10.0.0.1"', f'"timestamp": "{t}"']
    return "{" + ", ".join(parts) + "}"


def test_parse_reasons_and_strict_types(spark):
    rows = [
        msg(ev(1), 0),
        msg('{"event_id": 2, "session_id": 5, "timestamp": "2026-01-01T12:00:00Z"}', 1),
        msg('{"event_id": 3, "session_id": "s", "timestamp": "TBD"}', 2),
        msg('{"session_id": "s", "timestamp": "2026-01-01T12:00:00"}', 3),
        msg('{"event_id": 4, "event_type": "heart', 4),
        msg("", 5),
        msg(None, 6),
        msg("[1, 2]", 7),
        msg('{"app_version": "9"}', 8),
        msg('{"event_id": 5, "session_id": "s", "user_id": "12", "timestamp": "2026-01-01T12:00:00.123456789"}', 9),
        msg("{}", 10),
        msg(ev(6) + " and more", 11),
        msg(ev(7) + ev(8), 12),
        msg(ev(7) + " garbage }", 13),
        msg(ev(7) + "," + ev(8), 14),
        msg(ev(7) + "]}", 15),
        msg("null", 16),
        msg(" " + ev(9) + "\n", 17),
    ]
    out = {r["kafka_offset"]: r for r in E.parse_messages(spark.createDataFrame(rows, PLAYBACK_MESSAGES)).collect()}
    assert out[0]["reason"] is None and out[0]["bitrate_kbps"] == 900 and out[0]["event_time"] == T0
    assert out[1]["session_id"] is None and out[1]["reason"] == "no_session"
    assert out[2]["reason"] == "bad_time" and out[2]["session_id"] == "s"
    assert out[3]["reason"] == "no_event_id"
    assert {out[i]["reason"] for i in (4, 5, 6, 7, 11, 12, 13, 14, 15, 16)} == {"unparseable"}
    assert out[8]["reason"] == out[10]["reason"] == "no_event_id" and out[11]["event_id"] is None
    assert out[9]["user_id"] is None and out[9]["reason"] is None
    assert out[17]["reason"] is None and out[17]["event_id"] == 9
    assert out[9]["event_time"] == dt.datetime(2026, 1, 1, 12, 0, 0, 123456)
