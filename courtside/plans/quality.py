"""Jobs that check the landed tables."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.rules import Rule, breaking_rows, rule_report
from courtside.session import work_dir
from courtside.sources.tables import read_table

#: What the platform expects of its landed tables.
LANDED_RULES = (
    Rule("games_raw", "filled", "game_id"),
    Rule("games_raw", "unique", "game_id"),
    Rule("games_raw", "min", "home_score", "0"),
    Rule("games_raw", "min", "away_score", "0"),
    Rule("player_boxscores", "unique", "game_id,player"),
    Rule("player_boxscores", "refers_to", "game_id", "games_raw.game_id"),
    Rule("score_snapshots", "unique", "game_id,seq"),
    Rule("score_snapshots", "one_of", "status", "scheduled, live, halftime, final"),
    Rule("viewers", "unique", "user_id"),
    Rule("viewers", "filled", "email"),
    Rule("viewers", "one_of", "plan", "free, basic, premium, family"),
    Rule("search_requests", "min", "top_k", "1"),
    Rule("search_requests", "refers_to", "user_id", "viewers.user_id"),
    Rule("vector_index", "refers_to", "id", "games_raw.game_id"),
)


def check_tables(
    spark: SparkSession, tables_dir: str, rules: Sequence[Rule] = LANDED_RULES, root: str | None = None
) -> DataFrame:
    """Rows checked and broken per rule; the breaking rows are written to ``root/<table>`` with every rule they break."""
    base = root or work_dir(spark, "breaking-rows")
    by_table: dict[str, list[Rule]] = {}
    for rule in dict.fromkeys(rules):
        by_table.setdefault(rule.table_name, []).append(rule)
    reports = []
    for name, own in by_table.items():
        table, path = read_table(spark, tables_dir, name), os.path.join(base, name)
        breaking_rows(table, own, lambda other: read_table(spark, tables_dir, other)).write.parquet(path)
        reports.append(rule_report(table, own, spark.read.parquet(path)))
    return reduce(DataFrame.unionByName, reports)
