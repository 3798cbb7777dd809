"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "games_raw",
    "player_boxscores",
    "score_snapshots",
    "playback_messages",
    "viewers",
    "rosters",
    "vector_index",
    "search_requests",
]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if isinstance(v, float):
        return f"{v:.6e}"
    if isinstance(v, tuple):
        return tuple(_key(x) for x in v)
    return repr(v)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: tuple(_key(x) for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    import datetime as _dt

    out = []
    for r in df.collect():
        row = []
        for v in r:
            if isinstance(v, _dt.datetime) and v.tzinfo is None:
                v = v.replace(tzinfo=None)
            row.append(v)
        out.append(row)
    return list(df.columns), out


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Return None when equal, else a short description of the first differences."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalized(s_rows), normalized(d_rows)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    return (
        f"rows spark={len(a)} duckdb={len(b)}; only spark: {sorted(sa - sb, key=repr)[:limit]}; "
        f"only duckdb: {sorted(sb - sa, key=repr)[:limit]}"
    )
