"""Recommendations against plain recounts (all viewers are made up for the tests)."""

import datetime as dt
import random
from collections import Counter

from courtside.operators import recommend as R

T0 = dt.datetime(2026, 1, 1)


def views(seed: int = 2) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for user in range(60):
        for game in rng.sample(range(25), rng.choice([1, 2, 4, 9])):
            rows.append((user, f"g{min(game, 22):02d}", T0 + dt.timedelta(hours=rng.randrange(5))))
    rows += [(999, f"g{i:02d}", T0) for i in range(23)]
    return list({(u, g): (u, g, t) for u, g, t in rows}.values())


def recommended(known: list[tuple], k: int) -> dict[int, list[str]]:
    seen, viewers = {}, {}
    for user, game, time in known:
        seen.setdefault(user, []).append((-time.timestamp(), game))
        viewers.setdefault(game, set()).add(user)
    out = {}
    for user, games in seen.items():
        own = {g for _, g in games}
        score = {g: sum(len(viewers[g] & viewers[h]) for _, h in sorted(games)[:50]) for g in viewers.keys() - own}
        out[user] = sorted((g for g in score if score[g]), key=lambda g: (-score[g], g))[:k]
    return out


def test_recommendations_equal_a_recount(spark):
    rows = views()
    df = spark.createDataFrame(rows, "user_id long, game_id string, last_time timestamp")
    found = {}
    for r in R.recommend_matches(df).orderBy("rank").collect():
        found.setdefault(r["user_id"], []).append(r["game_id"])
    assert found == {u: g for u, g in recommended(rows, 5).items() if g}


def test_hidden_games_are_looked_for_among_known_views_only(spark):
    rows = views()
    by_user = {}
    for user, game, time in rows:
        by_user.setdefault(user, []).append((-time.timestamp(), game))
    hidden = {u: min(g)[1] for u, g in by_user.items() if len(g) > 1}
    known = [r for r in rows if hidden.get(r[0]) != r[1]]
    ranks, count = recommended(known, 5), Counter(g for _, g, _ in known)
    popular = sorted(count, key=lambda g: (-count[g], g))
    expected = {}
    for user, game in hidden.items():
        unseen = [g for g in popular if g not in {h for u, h, _ in known if u == user}][:5]
        expected[user] = (game, *(x.index(game) + 1 if game in x else None for x in (ranks[user], unseen)))
    tested = R.backtest(spark.createDataFrame(rows, "user_id long, game_id string, last_time timestamp"))
    assert {r["user_id"]: tuple(r)[1:] for r in tested.collect()} == expected
    rates = R.hit_rates(tested).first()
    assert rates["hit_rate"] == sum(e[1] is not None for e in expected.values()) / len(expected)
    assert rates["popular_hit_rate"] == sum(e[2] is not None for e in expected.values()) / len(expected)


def test_learned_recommendations_are_the_best_unseen_games_of_the_model(spark):
    rows = [(u, g, 60 * (1 + (u * 7 + int(g[1:])) % 50)) for u, g, _ in views()]
    found, model = R.recommend_learned(spark.createDataFrame(rows, "user_id long, game_id string, watch_s long"), k=3, rank=4, iterations=3)
    got, seen = {}, {}
    for r in found.orderBy("rank").collect():
        got.setdefault(r["user_id"], []).append((r["game_id"], r["score"]))
    for user, game, _ in rows:
        seen.setdefault(user, set()).add(game)
    games = {g for _, g, _ in rows}
    assert {u: len(g) for u, g in got.items()} == {u: min(3, len(games - s)) for u, s in seen.items() if games - s}
    assert all(not {g for g, _ in best} & seen[u] for u, best in got.items())
    every = [r["recommendations"] for r in model.recommendForAllUsers(len(games)).collect()]
    scores = {round(x["rating"], 4) for best in every for x in best}
    assert all(round(s, 4) in scores or any(abs(s - x) < 2e-4 for x in scores) for best in got.values() for _, s in best)
    assert all([s for _, s in best] == sorted((s for _, s in best), reverse=True) for best in got.values())


def test_scores_in_many_parts_equal_a_recount(spark):
    rows = views(seed=5)
    df = spark.createDataFrame(rows, "user_id long, game_id string, last_time timestamp")
    found = {}
    for r in R.recommend_matches(df, viewer_parts=3, pairs_per_part=20).orderBy("rank").collect():
        found.setdefault(r["user_id"], []).append(r["game_id"])
    assert found == {u: g for u, g in recommended(rows, 5).items() if g}


def test_a_viewer_of_many_games_is_not_written_as_pairs(spark, monkeypatch):
    rows = views() + [(1000, f"g{i:03d}", T0) for i in range(300)]
    written, stage = [], R.stage

    def counted(df, name):
        out = stage(df, name)
        written.append((name, out.count()))
        return out

    monkeypatch.setattr(R, "stage", counted)
    df = spark.createDataFrame(rows, "user_id long, game_id string, last_time timestamp")
    found = {}
    for r in R.recommend_matches(df).orderBy("rank").collect():
        found.setdefault(r["user_id"], []).append(r["game_id"])
    assert found == {u: g for u, g in recommended(rows, 5).items() if g}
    assert all(n <= len(rows) for _, n in written), written


def test_co_watched_games_equal_a_recount_without_writing_pairs(spark, monkeypatch):
    rows = views(seed=7) + [(1000, f"g{i:03d}", T0) for i in range(300)] + [(1001, f"g{i:03d}", T0) for i in range(40)]
    viewers, expected = {}, {}
    for user, game, _ in rows:
        viewers.setdefault(game, set()).add(user)
    for g, own in viewers.items():
        near = [(len(own & other), len(own | other), h) for h, other in viewers.items() if h != g and len(own & other) >= 2]
        best = sorted(near, key=lambda x: (-x[0] / x[1], -x[0], x[2]))[:10]
        expected |= {(g, i + 1): (h, both, both / either) for i, (both, either, h) in enumerate(best)}
    written, stage = [], R.stage

    def counted(df, name):
        out = stage(df, name)
        written.append((name, out.count()))
        return out

    monkeypatch.setattr(R, "stage", counted)
    df = spark.createDataFrame(rows, "user_id long, game_id string, last_time timestamp")
    for at_once in (8_000_000, 50):
        found = R.co_watched_games(df, pairs_per_part=at_once)
        assert {(r[0], r[1]): tuple(r)[2:] for r in found.collect()} == expected
    assert written and all(n <= len(rows) for _, n in written), written
