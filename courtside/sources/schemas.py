"""Declared schemas of every table the jobs read or write.

Raw inputs are read with these schemas, never inferred, so a file that
drifts surfaces as nulls or corrupt records instead of a silently new type.
"""

from pyspark.sql import types as T

GAMES_RAW = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("home_team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("home_score", T.LongType()),
        T.StructField("away_score", T.LongType()),
        T.StructField("key_performer", T.StringType()),
        T.StructField("match_summary", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

PLAYER_BOXSCORES = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("opponent", T.StringType()),
        T.StructField("points", T.LongType()),
        T.StructField("minutes", T.DoubleType()),
        T.StructField("starter", T.BooleanType()),
    ]
)

SCORE_SNAPSHOTS = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("period", T.IntegerType()),
        T.StructField("clock", T.StringType()),
        T.StructField("home_score", T.LongType()),
        T.StructField("away_score", T.LongType()),
        T.StructField("provider", T.StringType()),
    ]
)

PLAYBACK_MESSAGES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Fields of a viewer playback message, in the order producers write them.
PLAYBACK_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("game_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("position_s", T.LongType()),
        T.StructField("bitrate_kbps", T.LongType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

VIEWERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("signup_at", T.TimestampType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
    ]
)

ROSTERS = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("players", T.ArrayType(T.StringType())),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

VECTOR_METADATA = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("away_team", T.StringType()),
        T.StructField("momentum", T.DoubleType()),
        T.StructField("context", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

VECTOR_INDEX = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("values", T.ArrayType(T.FloatType())),
        T.StructField("metadata", VECTOR_METADATA),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("indexed_at", T.TimestampType()),
    ]
)

SEARCH_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("asked_at", T.TimestampType()),
        T.StructField("question", T.StringType()),
        T.StructField("top_k", T.IntegerType()),
        T.StructField("team_filter", T.StringType()),
        T.StructField("query_vector", T.ArrayType(T.FloatType())),
    ]
)


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "long": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


def _fields(text: str) -> T.StructType:
    """A schema written as ``name type, name type``."""
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in (f.split() for f in text.split(", "))])


# Tables that the jobs publish.
BRONZE_EVENTS = _fields(
    "kafka_partition int, kafka_offset long, kafka_ts timestamp, raw_value string, event_id long, event_type string, "
    "session_id string, user_id long, game_id string, region string, device string, position_s long, "
    "bitrate_kbps long, client_ip string, event_time timestamp, reason string"
)
SILVER_GAMES = _fields(
    "game_id string, event_time timestamp, timestamp string, home_team string, away_team string, home_score long, "
    "away_score long, key_performer string, match_summary string, source_file string, ingested_at timestamp"
)
GOLD_FEATURES = T.StructType(
    [*SILVER_GAMES.fields, T.StructField("momentum_score", T.DoubleType()), T.StructField("ai_feature_text", T.StringType())]
)
SILVER_EVENTS = _fields(
    "event_id long, event_type string, session_id string, user_id long, game_id string, region string, device string, "
    "position_s long, event_time timestamp, kafka_ts timestamp, home_team string, away_team string, "
    "game_time timestamp, bitrate_kbps long"
)
VIEWING_SESSIONS = _fields(
    "session_id string, game_id string, seq int, user_id long, start_time timestamp, end_time timestamp, "
    "watch_s double, events long, stopped boolean"
)

TABLES = {
    "games_raw": GAMES_RAW,
    "player_boxscores": PLAYER_BOXSCORES,
    "score_snapshots": SCORE_SNAPSHOTS,
    "playback_messages": PLAYBACK_MESSAGES,
    "viewers": VIEWERS,
    "rosters": ROSTERS,
    "vector_index": VECTOR_INDEX,
    "search_requests": SEARCH_REQUESTS,
}
