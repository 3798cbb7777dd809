"""Physical plan shape of the core jobs: few shuffles, no Python stages, filters pushed to the scan."""

import datetime as dt
import re

from courtside.plans import games as G
from courtside.plans import viewers as W
from courtside.sources.schemas import GAMES_RAW, PLAYBACK_MESSAGES, PLAYER_BOXSCORES

T0 = dt.datetime(2026, 1, 1)
PYTHON_NODES = re.compile(r"ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|FlatMapCoGroupsInPandas")


def _tables(spark, root):
    games = [(f"g{i}", f"2026-01-{i + 1:02d}T19:00:00", "Owls" if i % 2 else "Elks", "Foxes", 100 + i, 90, "P", "s", "f", T0) for i in range(12)]
    spark.createDataFrame(games, GAMES_RAW).write.parquet(f"{root}/games_raw.parquet")
    box = [(f"g{i}", "Ada", "Owls", "Foxes", 40 + i * 2, 30.0, True) for i in range(12)]
    spark.createDataFrame(box, PLAYER_BOXSCORES).write.parquet(f"{root}/player_boxscores.parquet")
    msgs = [("t", 0, i, T0, "g1", f'{{"event_id": {i}, "session_id": "s", "game_id": "g1", "timestamp": "2026-01-01T12:00:00Z"}}') for i in range(5)]
    spark.createDataFrame(msgs, PLAYBACK_MESSAGES).write.parquet(f"{root}/playback_messages.parquet")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_features_plan(spark, tmp_path):
    _tables(spark, str(tmp_path))
    plan = _plan(G.gold_features(spark, str(tmp_path)))
    assert plan.count("Exchange") <= 2
    assert not PYTHON_NODES.search(plan)


def test_search_matches_pushes_the_points_filter_into_the_scan(spark, tmp_path):
    _tables(spark, str(tmp_path))
    plan = _plan(G.search_matches(spark, str(tmp_path)))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(points,50\)", plan)
    assert not PYTHON_NODES.search(plan)


def test_event_reports_stay_in_the_jvm_and_skip_unused_game_joins(spark, tmp_path):
    _tables(spark, str(tmp_path))
    for job in (W.concurrent_viewers, W.audience_by_region, W.watch_time):
        plan = _plan(job(spark, str(tmp_path)))
        assert not PYTHON_NODES.search(plan), job.__name__
        assert "games_raw" not in plan, job.__name__
