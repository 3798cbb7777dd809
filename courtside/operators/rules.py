"""Validation rules given as data, checked over any table.

A rule names its table, what it demands, the columns it looks at and an argument:

* ``filled``: the columns are neither null nor blank
* ``min``: each value is at least the argument
* ``one_of``: each value is one of the argument's, which are separated by commas
* ``unique``: no other row has the same values; all rows of a repeated group break it
* ``refers_to``: the value occurs in the column that the argument names as
  ``table.column``, spaces at both ends aside

Except for ``filled``, rows with a null in the columns are not checked.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Rule(NamedTuple):
    table_name: str
    rule: str
    columns: str
    argument: str = ""

    def names(self) -> list[str]:
        return [c.strip() for c in self.columns.split(",")]


def read_rules(table: DataFrame) -> list[Rule]:
    """Rules from a table with the columns table_name, rule, columns and argument."""
    return [Rule(r["table_name"], r["rule"], r["columns"], r["argument"] or "") for r in table.select(*Rule._fields).collect()]


def _every(tests: Iterable[Column]) -> Column:
    return reduce(and_, tests)


def _checked(rule: Rule) -> Column:
    """Whether the rule looks at a row."""
    return F.lit(True) if rule.rule == "filled" else _every(F.col(c).isNotNull() for c in rule.names())


def _key(c: str | Column) -> Column:
    return F.trim((F.col(c) if isinstance(c, str) else c).cast("string"))


def _marked(rows: DataFrame, marks: DataFrame, on: dict[str, Column], mark: str) -> DataFrame:
    """``rows`` with a column ``mark``, true where a row of ``marks`` has the values of ``on``."""
    return rows.join(marks.withColumn(mark, F.lit(True)), _every(F.col(k) == v for k, v in on.items()), "left").drop(*on)


def _kept(rows: DataFrame, rule: Rule, mark: str, read: Callable[[str], DataFrame]) -> tuple[DataFrame, Column]:
    """``rows``, with a column ``mark`` if the rule needs one, and whether a checked row keeps the rule."""
    names = rule.names()
    if rule.rule == "filled":
        blank = [c for c in names if rows.schema[c].dataType == T.StringType()]
        return rows, _every([F.col(c).isNotNull() for c in names] + [F.col(c).rlike(r"\S") for c in blank])
    if rule.rule == "min":
        return rows, _every(F.col(c) >= F.lit(rule.argument).cast(rows.schema[c].dataType) for c in names)
    if rule.rule == "one_of":
        allowed = [v.strip() for v in rule.argument.split(",")]
        return rows, _every(F.col(c).cast("string").isin(allowed) for c in names)
    keys = {f"{mark}_{i}": F.col(c) for i, c in enumerate(names)}
    if rule.rule == "unique":
        groups = rows.where(_checked(rule)).groupBy(*[v.alias(k) for k, v in keys.items()]).count()
        return _marked(rows, groups.where("count > 1").drop("count"), keys, mark), F.col(mark).isNull()
    if rule.rule == "refers_to":
        table, column = rule.argument.split(".")
        known = read(table).select(_key(column).alias("known")).where("known is not null").distinct()
        found = []
        for k, v in keys.items():
            rows = _marked(rows, known.withColumnRenamed("known", k), {k: _key(v)}, f"{k}_found")
            found.append(F.col(f"{k}_found").isNotNull())
        return rows, _every(found)
    raise ValueError(f"unknown rule {rule.rule!r} for table {rule.table_name}")


def breaking_rows(table: DataFrame, rules: list[Rule], read: Callable[[str], DataFrame]) -> DataFrame:
    """Rows that break any of the table's ``rules``, with all those they break in ``broken``.

    ``read`` gives the tables that rules refer to. Rules about single rows cost
    one scan in all; ``unique`` and ``refers_to`` join the rows with repeated
    or known values, of which there is one each, so frequent values add no rows.
    """
    rows, broken = table, []
    for i, rule in enumerate(rules):
        rows, kept = _kept(rows, rule, f"_rule{i}", read)
        label = F.struct(*[F.lit(v).alias(f) for f, v in list(rule._asdict().items())[1:]])
        broken.append(F.when(_checked(rule) & ~kept, label))
    found = rows.select(*table.columns, F.filter(F.array(*broken), lambda r: r.isNotNull()).alias("broken"))
    return found.where(F.size("broken") > 0)


def rule_report(table: DataFrame, rules: list[Rule], breaking: DataFrame) -> DataFrame:
    """Per rule the rows it ``checked`` and those that have ``broken`` it, given the table's breaking rows."""
    counts = table.agg(*[F.count_if(_checked(r)).alias(f"n{i}") for i, r in enumerate(rules)])
    fields = [F.struct(*[F.lit(v).alias(f) for f, v in r._asdict().items()], F.col(f"n{i}").alias("checked")) for i, r in enumerate(rules)]
    checked = counts.select(F.inline(F.array(*fields)))
    broken = breaking.select(F.inline("broken")).groupBy("rule", "columns", "argument").agg(F.count(F.lit(1)).alias("broken"))
    met = checked.join(broken, ["rule", "columns", "argument"], "left")
    return met.select("table_name", "rule", "columns", "checked", F.coalesce("broken", F.lit(0)).alias("broken"))
