"""Match recommendations from co-viewing and from a learned factor model.

Views are deduplicated to one row per (user, game) first, so a viewer
contributes at most one pair per two games they watched. The pairs are counted
inside the tasks, which get each viewer's list of games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.vectors import norm
from courtside.operators.nearest import nearest
from courtside.operators.vectors import sample_centres
from courtside.session import ship_package, stage


def views(events: DataFrame, games: DataFrame) -> DataFrame:
    """Distinct (user_id, game_id) with both known and the game a Silver game, plus the last event time."""
    g = games.select("game_id")
    v = (
        events.where(F.col("user_id").isNotNull() & F.col("game_id").isNotNull())
        .groupBy("user_id", "game_id")
        .agg(F.max("event_time").alias("last_time"))
    )
    return v.join(g, "game_id", "left_semi")


def numbered_games(v: DataFrame) -> DataFrame:
    """(game_id, game): the viewed games numbered from 1 in the order of their ids."""
    start = F.substring("game_id", 1, 2)
    games = v.select("game_id").distinct().withColumn("start", start)
    games = stage(games.withColumn("place", F.row_number().over(Window.partitionBy("start").orderBy("game_id"))), "numbered-games")
    before = F.sum("n").over(Window.orderBy("start")) - F.col("n")
    starts = games.groupBy("start").agg(F.count(F.lit(1)).alias("n")).select("start", before.alias("before"))
    return games.join(starts, "start").select("game_id", (F.col("before") + F.col("place")).cast("int").alias("game"))


def shared_viewers(games, counts, part: int, parts: int, pairs_at_once: int):
    """Yields (h, g, shared) arrays: how many viewers of ``g`` also viewed ``h``, in the order of ``h`` and ``g``.

    ``games`` are the viewers' games one after the other, ``counts`` of each.
    ``g`` are the games whose number is ``part`` modulo ``parts``. Each time come
    all pairs of a few of these, about ``pairs_at_once`` before they are counted.
    """
    import numpy as np

    starts = np.repeat(np.cumsum(counts) - counts, counts)
    lengths = np.repeat(counts, counts)
    mine = np.flatnonzero(games % parts == part)
    mine = mine[np.argsort(games[mine], kind="stable")]
    ends = np.append(np.flatnonzero(np.diff(games[mine])) + 1, len(mine)) if len(mine) else mine
    block = np.cumsum(lengths[mine])[ends - 1] // pairs_at_once
    cuts = [0, *ends[:-1][np.diff(block) > 0], len(mine)]
    for a, b in zip(cuts, cuts[1:]):
        at = mine[a:b]
        if not len(at):
            continue
        n, low = lengths[at], games[at[0]]
        width = int(games[at[-1]] - low) // parts + 1
        other = np.arange(n.sum()) + np.repeat(starts[at] - np.cumsum(n) + n, n)
        pairs, shared = np.unique(games[other] * width + np.repeat((games[at] - low) // parts, n), return_counts=True)
        h, g = np.divmod(pairs, width)
        yield h, g * parts + low, shared


def parts_of_games(lists: DataFrame, views_per_part: int) -> int:
    """How many parts the games of the viewers' ``lists`` are dealt into."""
    views = lists.agg(F.sum(F.size("games"))).first()[0] or 0
    return max(6, -(-views // views_per_part))


def _most_alike(k: int, min_shared: int, parts: int, pairs_at_once: int):
    """Ranks the ``k`` games most like each game of one part."""

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        games, n = (pc.list_flatten(table[c]).to_numpy().astype("int64") for c in ("games", "viewers"))
        counts = pc.list_value_length(table["games"]).to_numpy().astype("int64")
        viewers = np.zeros(games.max() + 1, dtype="int64")
        viewers[games] = n
        for h, g, shared in shared_viewers(games, counts, table["tile"][0].as_py(), parts, pairs_at_once):
            near = (h != g) & (shared >= min_shared)
            h, g, shared = h[near], g[near], shared[near]
            jaccard = shared / (viewers[g] + viewers[h] - shared)
            order = np.lexsort((h, -shared, -jaccard, g))
            rank = np.arange(len(order)) - np.searchsorted(g[order], g[order]) + 1
            order, rank = order[rank <= k], rank[rank <= k]
            found = g[order].astype("int32"), rank.astype("int32"), h[order].astype("int32"), shared[order], jaccard[order]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["game", "rank", "other", "shared", "jaccard"])

    return run


def co_watched_games(
    v: DataFrame, k: int = 10, min_shared: int = 2, pairs_per_part: int = 8_000_000, views_per_part: int = 500_000
) -> DataFrame:
    """The ``k`` games most like each game by Jaccard similarity of their viewers.

    A task gets the lists of games of all viewers of one part of the games, so
    it counts all pairs of these games and returns only the ``k`` best of each.
    """
    ship_package(v.sparkSession)
    viewers = v.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
    games = stage(numbered_games(v).join(viewers, "game_id"), "game-numbers")
    lists = v.join(games, "game_id").groupBy("user_id").agg(F.collect_list("game").alias("games"), F.collect_list("n").alias("viewers"))
    lists = stage(lists, "viewed-games")
    parts = parts_of_games(lists, views_per_part)
    rows = lists.select(F.explode(F.array_distinct(F.transform("games", lambda g: g % parts))).alias("tile"), "games", "viewers")
    alike = rows.repartitionById(parts, "tile").mapInArrow(
        _most_alike(k, min_shared, parts, pairs_per_part), "game int, rank int, other int, shared long, jaccard double"
    )
    others = games.select(F.col("game").alias("other"), F.col("game_id").alias("other_game_id"))
    return alike.join(games, "game").join(others, "other").select("game_id", "rank", "other_game_id", "shared", "jaccard")


def _best_unseen(k: int, parts: int, pairs_at_once: int):
    """Scores the games of one part for the viewers of one part; gives each viewer's ``k`` best unseen ones."""

    def run(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches).combine_chunks()
        part = table["tile"][0].as_py() % parts
        games, recent = (pc.list_flatten(table[c]).to_numpy().astype("int64") for c in ("games", "recent"))
        counts, asked = (pc.list_value_length(table[c]).to_numpy().astype("int64") for c in ("games", "recent"))
        viewer, asking = np.repeat(np.arange(len(counts)), counts), np.repeat(np.arange(len(asked)), asked)
        history = np.append(0, np.cumsum(asked)).tolist()
        best = tuple(np.empty(0, "int64") for _ in range(3))
        for h, g, shared in shared_viewers(games, counts, part, parts, pairs_at_once):
            low, high = g.min(), g.max()
            g = (g - low) // parts
            place = np.append(0, np.cumsum(np.bincount(h, minlength=games.max() + 1)))
            first, after = place[recent], place[recent + 1]
            users = np.unique(asking[after > first])
            first, after = first.tolist(), after.tolist()
            own = np.flatnonzero((games >= low) & (games <= high) & (games % parts == part))
            seen, owner = (games[own] - low) // parts, viewer[own]
            own_first, own_after = np.searchsorted(owner, users), np.searchsorted(owner, users, "right")
            score = np.zeros(g.max() + 1, dtype="int64")
            found = [best]
            for user, a, b in zip(users.tolist(), own_first.tolist(), own_after.tolist()):
                met = []
                for i in range(history[user], history[user + 1]):
                    if after[i] > first[i]:
                        there = g[first[i] : after[i]]
                        so_far = score[there]
                        met.append(there[so_far == 0])
                        score[there] = so_far + shared[first[i] : after[i]]
                there = np.concatenate(met)
                score[seen[a:b]] = 0
                reached = score[there]
                score[there] = 0
                least = max(1, np.partition(reached, -k)[-k]) if len(reached) > k else 1
                near = np.flatnonzero(reached >= least)
                near = near[np.lexsort((there[near], -reached[near]))[:k]]
                found.append((np.full(len(near), user), there[near] * parts + low, reached[near]))
            user, game, reached = (np.concatenate(c) for c in zip(*found))
            order = np.lexsort((game, -reached, user))
            order = order[np.arange(len(order)) - np.searchsorted(user[order], user[order]) < k]
            best = user[order], game[order], reached[order]
        user, game, reached = best
        yield pa.RecordBatch.from_arrays(
            [pa.array(table["user_id"].to_numpy()[user]), pa.array(game.astype("int32")), pa.array(reached)], names=["user_id", "game", "score"]
        )

    return run


def recommend_matches(
    v: DataFrame, k: int = 5, history: int = 50, viewer_parts: int = 2, pairs_per_part: int = 8_000_000, views_per_part: int = 500_000
) -> DataFrame:
    """Up to ``k`` unseen games per viewer scored by summed co-viewing with their recent history.

    A viewer's history is their ``history`` most recently watched games;
    ``score(u, g) = sum over h in history(u) of co(h, g)``. The pairs of games
    that a viewer watched grow with the square of their number, and the scores
    far outnumber even these. So neither is sent or written: each part of the
    viewers meets the viewers of each part of the games in one task, as lists of
    games. The task counts about ``pairs_per_part`` pairs at a time, sums the
    scores and returns ``k`` games per viewer.
    """
    ship_package(v.sparkSession)
    games = stage(numbered_games(v), "game-numbers")
    hw = Window.partitionBy("user_id").orderBy(F.col("last_time").desc(), F.col("game_id").asc())
    seen = v.select("user_id", "game_id", (F.row_number().over(hw) <= history).alias("is_recent")).join(games, "game_id")
    lists = seen.groupBy("user_id").agg(
        F.collect_list("game").alias("games"), F.collect_list(F.when(F.col("is_recent"), F.col("game"))).alias("recent")
    )
    lists = stage(lists, "viewed-games")
    parts = parts_of_games(lists, views_per_part)
    own = F.pmod(F.xxhash64("user_id"), F.lit(viewer_parts)).cast("int")
    every, viewed = F.sequence(F.lit(0), F.lit(parts - 1)), F.array_distinct(F.transform("games", lambda g: g % parts))
    tiles = F.transform(
        F.sequence(F.lit(0), F.lit(viewer_parts - 1)),
        lambda a: F.transform(F.when(a == own, every).otherwise(viewed), lambda b: a * parts + b),
    )
    rows = lists.select(F.explode(F.flatten(tiles)).alias("tile"), "user_id", "games", "recent")
    asks = F.floor(F.col("tile") / parts) == own
    rows = rows.withColumn("recent", F.when(asks, F.col("recent")).otherwise(F.array().cast("array<int>")))
    tasks = rows.repartitionById(viewer_parts * parts, "tile")
    best = tasks.mapInArrow(_best_unseen(k, parts, pairs_per_part), "user_id long, game int, score long")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("game").asc())
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).join(games, "game")
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "game_id", "score")


def backtest(v: DataFrame, k: int = 5) -> DataFrame:
    """Hides each viewer's last game and looks for it among ``k`` recommendations and ``k`` popular games.

    All last games are hidden together, so nobody's hidden view counts towards
    anyone's recommendations. Viewers of a single game keep it and are not
    tested. ``rank`` and ``popular_rank`` are null where the game is not found.
    """
    latest = F.min(F.struct((-F.unix_micros("last_time")).alias("t"), "game_id"))
    picked = v.groupBy("user_id").agg(latest.alias("last"), F.count("*").alias("n")).where("n > 1")
    hidden = stage(picked.select("user_id", "last.game_id"), "hidden-views")
    known = stage(v.join(hidden, ["user_id", "game_id"], "left_anti"), "known-views")
    found = recommend_matches(known, k).select("user_id", "game_id", "rank")

    # Only as many popular games are ranked as the longest history could push aside.
    most = known.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    top = known.groupBy("game_id").agg(F.count("*").alias("viewers")).orderBy(F.desc("viewers"), "game_id").limit(most + k)
    place = F.row_number().over(Window.orderBy(F.desc("viewers"), "game_id"))
    top = stage(top.select("game_id", place.alias("place")), "popular-games")
    aimed = hidden.join(top, "game_id")
    ahead = known.join(top.withColumnRenamed("place", "seen"), "game_id").select("user_id", "seen")
    passed = aimed.join(ahead, "user_id", "left").groupBy("user_id", "place").agg(F.count_if(F.col("seen") < F.col("place")).alias("passed"))
    popular = passed.select("user_id", (F.col("place") - F.col("passed")).cast("int").alias("popular_rank")).where(F.col("popular_rank") <= k)
    return hidden.join(found, ["user_id", "game_id"], "left").join(popular, "user_id", "left").select(
        "user_id", "game_id", "rank", "popular_rank"
    )


def hit_rates(tested: DataFrame) -> DataFrame:
    """Share of tested viewers whose hidden game was recommended, and was popular."""
    return tested.agg(
        F.count("*").alias("viewers"),
        F.try_divide(F.count("rank"), F.count("*")).alias("hit_rate"),
        F.try_divide(F.count("popular_rank"), F.count("*")).alias("popular_hit_rate"),
    )


def dense_ids(keys: DataFrame, name: str) -> DataFrame:
    """Number distinct keys 0, 1, 2, ... in parallel, without a single-partition window.

    The keys are written once so their partitioning is fixed; each
    partition is counted, the counts (one per partition) become offsets, and
    a row's number is its partition's offset plus its position in it.
    """
    from courtside.session import work_dir

    spark = keys.sparkSession
    path = work_dir(spark, "dense-ids")
    keys.write.parquet(path)
    fixed = spark.read.parquet(path).select(
        "*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m")
    )
    sizes = fixed.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1))).alias("_o")
    )
    numbered = fixed.join(F.broadcast(offsets), "_p").select(
        *keys.columns,
        (F.coalesce(F.col("_o"), F.lit(0)) + F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)).cast("int").alias(name),
    )
    return numbered


def recommend_learned(
    history: DataFrame,
    k: int = 5,
    rank: int = 16,
    reg: float = 0.05,
    alpha: float = 1.0,
    iterations: int = 10,
    seed: int = 11,
):
    """Implicit-feedback ALS on watch time; returns (recommendations, model).

    Confidence grows with ``log1p(watch_s / 60)``. Recommendations are the
    ``k`` best-scored games each viewer has not viewed, ties to the smaller id.
    """
    from pyspark.ml.recommendation import ALS

    from courtside.session import work_dir

    spark = history.sparkSession
    staged = work_dir(spark, "als-history")
    history.select("user_id", "game_id", "watch_s").write.parquet(staged)
    history = spark.read.parquet(staged)
    items = dense_ids(history.select("game_id").distinct(), "item")
    uidx = dense_ids(history.select("user_id").distinct(), "user")
    data = (
        history.join(items, "game_id")
        .join(uidx, "user_id")
        .select("user", "item", "user_id", "game_id", F.log1p(F.col("watch_s") / 60.0 + 1.0).alias("rating"))
    )
    # ALS passes over its input many times; write it once so the history is not recomputed.
    path = work_dir(history.sparkSession, "als-input")
    data.write.parquet(path)
    data = history.sparkSession.read.parquet(path)
    als = ALS(
        rank=rank, regParam=reg, alpha=alpha, maxIter=iterations, implicitPrefs=True, seed=seed,
        userCol="user", itemCol="item", ratingCol="rating", coldStartStrategy="drop", nonnegative=False,
    )
    model = als.fit(data)
    # A viewer's own games may rank first, so each is given as many more as they have watched.
    watched = data.groupBy("user").agg(F.count(F.lit(1)).alias("n"))
    asked = model.userFactors.withColumnRenamed("id", "user").join(watched, "user").select(
        F.col("user").cast("long").alias("request_id"), F.col("features").alias("vector"), (F.col("n") + k).cast("int").alias("k"),
        F.lit(None).cast("string").alias("team"),
    )
    games = stage(model.itemFactors.withColumnRenamed("id", "item").join(items, "item").select(
        F.col("game_id").alias("id"), F.col("features").alias("vector"), F.lit(None).cast("string").alias("team")
    ), "game-factors")
    known = games.select("id", F.col("vector").alias("values"), norm("vector").alias("norm")).where("norm > 0")
    found = nearest(stage(asked, "viewer-factors"), games, sample_centres(known) or [[0.0] * rank], ("dot",))
    flat = found.select(F.col("request_id").cast("int").alias("user"), F.col("id").alias("game_id"), "score")
    unseen = flat.join(data.select("user", "game_id"), ["user", "game_id"], "left_anti").join(uidx, "user")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("game_id").asc())
    ranked = unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "game_id", "score"), model


def hold_out_last(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split watch history into (training rows, each viewer's last-watched game).

    Viewers with a single game keep it for training and are not scored.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("last_seen").desc(), F.col("game_id").desc())
    ranked = history.withColumn("_r", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    held = ranked.where((F.col("_r") == 1) & (F.col("_n") > 1)).select("user_id", "game_id")
    train = ranked.join(held, ["user_id", "game_id"], "left_anti").drop("_r", "_n")
    return train, held


def learned_hit_rate(history: DataFrame, k: int = 5, **params) -> DataFrame:
    """Share of viewers whose held-out last game is among their ``k`` recommendations."""
    train, held = hold_out_last(history)
    recs, _ = recommend_learned(train, k=k, **params)
    flagged = held.join(recs.select("user_id", "game_id", F.lit(True).alias("hit")), ["user_id", "game_id"], "left")
    counts = flagged.agg(F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("hit").isNotNull()).alias("hits"))
    return counts.withColumn("hit_rate", F.try_divide(F.col("hits"), F.col("viewers")))
