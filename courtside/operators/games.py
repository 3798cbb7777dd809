"""Silver games and the per-game features built on them.

Silver games are landed games with trimmed keys, a parsed UTC ``event_time``
and one row per ``game_id``; rows that cannot be trusted go to quarantine
with every reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.text import one_decimal, render
from courtside.functions.time import parse_utc_iso, utc_month

GAME_COLUMNS = [
    "game_id",
    "event_time",
    "timestamp",
    "home_team",
    "away_team",
    "home_score",
    "away_score",
    "key_performer",
    "match_summary",
    "source_file",
    "ingested_at",
]

# Reasons a landed game is quarantined, in the order they are reported.
REASONS = ["null_game_id", "bad_time", "null_team", "same_team", "negative_score"]


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def typed_games(raw: DataFrame) -> DataFrame:
    """Trim the keys, parse ``event_time`` and attach the list of reasons (empty when valid)."""
    g = raw.select(
        F.trim("game_id").alias("game_id"),
        parse_utc_iso(F.col("timestamp")).alias("event_time"),
        F.col("timestamp"),
        F.trim("home_team").alias("home_team"),
        F.trim("away_team").alias("away_team"),
        F.col("home_score"),
        F.col("away_score"),
        F.trim("key_performer").alias("key_performer"),
        F.col("match_summary"),
        F.col("source_file"),
        F.col("ingested_at"),
    )
    checks = [
        _blank(F.col("game_id")),
        F.col("event_time").isNull(),
        _blank(F.col("home_team")) | _blank(F.col("away_team")),
        F.coalesce(F.col("home_team") == F.col("away_team"), F.lit(False)),
        F.coalesce((F.col("home_score") < 0) | (F.col("away_score") < 0), F.lit(False)),
    ]
    reasons = F.filter(
        F.array(*[F.when(check, F.lit(name)) for check, name in zip(checks, REASONS)]),
        lambda r: r.isNotNull(),
    )
    return g.withColumn("reasons", reasons)


def latest_per_game(valid: DataFrame) -> DataFrame:
    """One row per ``game_id``: the one landed last.

    ``max`` over a struct led by ``ingested_at`` is a plain aggregate, so a
    game resent many times is combined map-side before the shuffle, and ties
    resolve the same way on every retry.
    """
    rest = [c for c in GAME_COLUMNS if c not in ("game_id", "ingested_at")]
    latest = valid.groupBy("game_id").agg(F.max(F.struct("ingested_at", *rest)).alias("v"))
    return latest.select("game_id", *[F.col(f"v.{c}").alias(c) for c in GAME_COLUMNS if c != "game_id"]).select(
        *GAME_COLUMNS
    )


def validate_silver_games(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed games into (Silver games, quarantined rows with ``reasons``)."""
    typed = typed_games(raw)
    valid = typed.where(F.size("reasons") == 0).drop("reasons")
    quarantine = typed.where(F.size("reasons") > 0)
    return latest_per_game(valid), quarantine


def silver_games(raw: DataFrame) -> DataFrame:
    return validate_silver_games(raw)[0]


def silver_report(raw: DataFrame) -> DataFrame:
    """Counts of rows read, valid, quarantined and removed as duplicates, in one pass."""
    typed = typed_games(raw)
    ok = F.size("reasons") == 0
    return typed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(ok).alias("valid"),
        F.count_if(~ok).alias("quarantined"),
        (F.count_if(ok) - F.count_distinct(F.when(ok, F.col("game_id")))).alias("deduplicated"),
    )


def rolling_momentum(
    games: DataFrame,
    key: str = "home_team",
    order: tuple[str, ...] = ("event_time", "game_id"),
    value: str = "home_score",
    n: int = 3,
    out: str = "momentum_score",
    by_month: bool = False,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it per ``key``.

    A null value takes its slot in the frame but is left out of the mean; the
    first rows of a key use shorter frames. The frame includes the current
    game, so this is a post-game feature, not a pre-game prediction input.

    One task windows all rows of a key, after a single shuffle. With
    ``by_month`` it is the rows of a key and month of the first ``order``
    column, so a key with most of the rows spreads over as many tasks as it has
    months. The first rows of a month then take what their frames lack from the
    last rows of the months before, of which each month hands on ``n - 1``.
    """
    if not by_month:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(1 - n, 0)
        return games.withColumn(out, F.avg(value).over(w))
    names = games.columns
    month = Window.partitionBy(key, "_month").orderBy(*order)
    rows = games.withColumn("_month", utc_month(F.col(order[0]))).withColumns(
        {
            "_frame": F.collect_list(F.struct(F.col(value).alias("v"))).over(month.rowsBetween(1 - n, 0)),
            "_place": F.row_number().over(month),
            "_last": F.lead(F.lit(True)).over(month).isNull(),
        }
    )

    def last(frame: Column, size: Column | int) -> Column:
        return F.slice(frame, F.greatest(F.size(frame) - size + 1, F.lit(1)), size)

    ends = rows.where("_last").select(F.col(key).alias("_key"), F.col("_month").alias("_of"), last(F.col("_frame"), F.lit(n - 1)).alias("_end"))
    months = Window.partitionBy("_key").orderBy("_of").rowsBetween(1 - n, -1)
    carried = ends.select("_key", "_of", F.flatten(F.collect_list("_end").over(months)).alias("_before"))
    joined = rows.join(carried, F.col(key).eqNullSafe(F.col("_key")) & F.col("_month").eqNullSafe(F.col("_of")))
    frame = F.concat(last(F.col("_before"), F.greatest(F.lit(n) - F.col("_place"), F.lit(0))), "_frame")
    known = F.filter(F.transform(frame, lambda x: x["v"].cast("double")), lambda v: v.isNotNull())
    mean = F.try_divide(F.aggregate(known, F.lit(0.0), lambda s, v: s + v), F.size(known))
    return joined.withColumn(out, mean).select(*[c for c in names if c != out], out)


def feature_text(df: DataFrame, out: str = "ai_feature_text") -> DataFrame:
    """One sentence per game: time, home team, momentum to one decimal and key performer.

    Any null part makes the whole sentence null, so such rows are never embedded.
    """
    sentence = render(
        "As of ",
        F.trim(F.col("timestamp")),
        ", the ",
        F.col("home_team"),
        " are showing a momentum score of ",
        one_decimal(F.col("momentum_score")),
        ". Key historical performer: ",
        F.col("key_performer"),
    )
    return df.withColumn(out, sentence)


def gold_features(silver: DataFrame, by_month: bool = False) -> DataFrame:
    """Silver games plus ``momentum_score`` and ``ai_feature_text``; ``by_month`` as in ``rolling_momentum``."""
    return feature_text(rolling_momentum(silver, by_month=by_month))


def scored(games: DataFrame) -> DataFrame:
    """Games whose two scores are both known."""
    return games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def game_outcome(games: DataFrame) -> DataFrame:
    """Winner, loser, margin and tie flag; a tie names the away team the winner.

    All four are null when a score is missing.
    """
    known = F.col("home_score").isNotNull() & F.col("away_score").isNotNull()
    home_wins = F.col("home_score") > F.col("away_score")
    return games.select(
        "game_id",
        F.when(known, F.when(home_wins, F.col("home_team")).otherwise(F.col("away_team"))).alias("winner"),
        F.when(known, F.when(home_wins, F.col("away_team")).otherwise(F.col("home_team"))).alias("loser"),
        F.when(known, F.abs(F.col("home_score") - F.col("away_score"))).alias("margin"),
        F.when(known, F.col("home_score") == F.col("away_score")).alias("is_tie"),
    )


# The three match narratives: a big win, a close finish and a held lead.
NARRATIVE_TEMPLATES = (
    "A dominant performance by {winner}, winning by {margin} points.",
    "A nail-biter at the buzzer! {winner} secured the win in the final seconds.",
    "Despite a late surge from the {loser}, {winner} held their lead.",
)


def _fill(template: str) -> Column:
    parts: list = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(head)
        parts.append(F.col(name).cast("string"))
    if rest:
        parts.append(rest)
    return render(*parts)


def seeded_pick(seed: int, key: Column, n: Column) -> Column:
    """A 1-based index in ``1..n`` that depends only on the seed and the key."""
    return F.pmod(F.xxhash64(F.lit(seed), key), n) + F.lit(1)


def match_narrative(games: DataFrame, seed: int = 7, templates=NARRATIVE_TEMPLATES) -> DataFrame:
    """One narrative per scored game, the template picked by a hash of (seed, game_id)."""
    outcome = game_outcome(scored(games))
    filled = F.array(*[_fill(t) for t in templates])
    pick = seeded_pick(seed, F.col("game_id"), F.lit(len(templates)))
    return outcome.select("game_id", F.element_at(filled, pick.cast("int")).alias("narrative"))


UNKNOWN_PLAYER = "Unknown Player"


def clean_roster(rosters: DataFrame) -> DataFrame:
    """Roster names trimmed, null names removed."""
    return rosters.select(
        "team",
        F.filter(F.transform("players", lambda p: F.trim(p)), lambda p: p.isNotNull()).alias("players"),
    )


def roster_lookup(games: DataFrame, rosters: DataFrame, seed: int = 7) -> DataFrame:
    """One featured home-team player per game, or ``Unknown Player`` without a roster.

    The roster is a dimension table (one row per team); Catalyst broadcasts it
    when its measured size is under the broadcast threshold.
    """
    r = clean_roster(rosters)
    joined = games.select("game_id", "home_team").join(r, games["home_team"] == r["team"], "left")
    size = F.coalesce(F.size("players"), F.lit(0))
    pick = seeded_pick(seed, F.col("game_id"), F.greatest(size, F.lit(1)).cast("long")).cast("int")
    player = F.when(size > 0, F.element_at("players", pick)).otherwise(F.lit(UNKNOWN_PLAYER))
    return joined.select("game_id", "home_team", player.alias("player"))


def key_performer_check(games: DataFrame, rosters: DataFrame) -> DataFrame:
    """Classify each game's key performer against the home roster."""
    r = clean_roster(rosters)
    joined = games.select("game_id", "home_team", "key_performer").join(
        r, games["home_team"] == r["team"], "left"
    )
    kp = F.col("key_performer")
    status = (
        F.when(_blank(kp), "missing")
        .when(kp == F.lit(UNKNOWN_PLAYER), "unknown_player")
        .when(F.coalesce(F.size("players"), F.lit(0)) == 0, "no_roster")
        .when(F.array_contains("players", kp), "in_roster")
        .otherwise("not_in_roster")
    )
    return joined.select("game_id", "home_team", "key_performer", status.alias("status"))


def latest_features(gold: DataFrame, as_of: Column) -> DataFrame:
    """Newest Gold row per home team at or before ``as_of``, ranked by momentum.

    The per-team pick is a plain aggregate; the ranking then runs over one
    row per team.
    """
    cols = ["event_time", "game_id", "momentum_score", "ai_feature_text"]
    newest = (
        gold.where(F.col("event_time") <= as_of)
        .groupBy(F.col("home_team").alias("team"))
        .agg(F.max(F.struct(*cols)).alias("v"))
        .select("team", *[F.col(f"v.{c}").alias(c) for c in cols])
    )
    w = Window.orderBy(F.col("momentum_score").desc_nulls_last(), F.col("team").asc())
    return newest.select(
        "team", "game_id", "event_time", "momentum_score", "ai_feature_text", F.row_number().over(w).alias("rank")
    )


def score_corrections(raw: DataFrame) -> DataFrame:
    """Games whose landed record changed between deliveries.

    A version is a distinct (home_score, away_score, key_performer), dated by
    the first time it landed; grouping treats nulls as equal.
    """
    g = raw.select(
        F.trim("game_id").alias("game_id"), "home_score", "away_score", "key_performer", "ingested_at"
    ).where(~_blank(F.col("game_id")))
    versions = g.groupBy("game_id", "home_score", "away_score", "key_performer").agg(
        F.min("ingested_at").alias("dated"), F.max("ingested_at").alias("last_seen")
    )
    v = F.struct("dated", "home_score", "away_score", "key_performer")
    per_game = versions.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("dated").alias("first_ingested_at"),
        F.max("last_seen").alias("last_ingested_at"),
        F.min(v).alias("first"),
        F.max(v).alias("last"),
    )
    return per_game.where(F.col("versions") >= 2).select(
        "game_id",
        "versions",
        "first_ingested_at",
        "last_ingested_at",
        F.col("first.home_score").alias("first_home"),
        F.col("first.away_score").alias("first_away"),
        F.col("last.home_score").alias("last_home"),
        F.col("last.away_score").alias("last_away"),
    )


LINEAGE = {
    "game_id": ["game_id"],
    "event_time": ["timestamp"],
    "timestamp": ["timestamp"],
    "home_team": ["home_team"],
    "away_team": ["away_team"],
    "home_score": ["home_score"],
    "away_score": ["away_score"],
    "key_performer": ["key_performer"],
    "match_summary": ["match_summary"],
    "source_file": ["source_file"],
    "ingested_at": ["ingested_at"],
    "momentum_score": ["home_team", "timestamp", "game_id", "home_score"],
    "ai_feature_text": ["timestamp", "home_team", "game_id", "home_score", "key_performer"],
}


def with_lineage_metadata(gold: DataFrame, source: str = "games_raw") -> DataFrame:
    """Record in each Gold column's field metadata the landed columns it derives from."""
    out = gold
    for name, sources in LINEAGE.items():
        if name in gold.columns:
            out = out.withMetadata(name, {"lineage": {"table": source, "columns": sources}})
    return out


def lineage(gold: DataFrame, run_id: str) -> DataFrame:
    """Source file and landing time of the row Silver kept for each game, and the run id."""
    return gold.select("game_id", "source_file", "ingested_at", F.lit(run_id).alias("run_id"))
