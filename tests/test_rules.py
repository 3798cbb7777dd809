import pytest

from courtside.operators.rules import Rule, breaking_rows, read_rules, rule_report

ROWS = [(1, "a", 5), (1, "a", 5), (2, " b ", -1), (None, "", None), (3, None, 0), (4, "z", 2)]
RULES = [
    Rule("t", "filled", "name"),
    Rule("t", "min", "points", "0"),
    Rule("t", "unique", "id,name"),
    Rule("t", "refers_to", "name", "names.name"),
    Rule("t", "one_of", "id", "1, 2, 3"),
]


def _tables(spark):
    table = spark.createDataFrame(ROWS, "id long, name string, points int")
    names = spark.createDataFrame([("a ",), ("b",), ("b",), (None,)], "name string")
    return table, {"names": names}.__getitem__


def test_each_breaking_row_carries_every_rule_it_breaks(spark):
    table, read = _tables(spark)
    found = breaking_rows(table, RULES, read).collect()
    broken = sorted((str(r["id"]), r["name"], sorted(b["rule"] for b in r["broken"])) for r in found if r["name"] is not None)
    assert broken == [
        ("1", "a", ["unique"]),
        ("1", "a", ["unique"]),
        ("2", " b ", ["min"]),
        ("4", "z", ["one_of", "refers_to"]),
        ("None", "", ["filled", "refers_to"]),
    ]
    assert [[b["rule"] for b in r["broken"]] for r in found if r["name"] is None] == [["filled"]]


def test_report_has_a_row_per_rule_also_when_nothing_breaks_it(spark):
    table, read = _tables(spark)
    rules = [*RULES, Rule("t", "min", "id", "1")]  # a further rule is a further row, and no code
    report = rule_report(table, rules, breaking_rows(table, rules, read))
    counts = {(r["rule"], r["columns"]): (r["checked"], r["broken"]) for r in report.collect()}
    assert counts == {
        ("filled", "name"): (6, 2),
        ("min", "points"): (5, 1),
        ("unique", "id,name"): (4, 2),
        ("refers_to", "name"): (5, 2),
        ("one_of", "id"): (5, 1),
        ("min", "id"): (5, 0),
    }


def test_rules_come_from_a_table_and_unknown_ones_are_refused(spark):
    stored = spark.createDataFrame([("t", "filled", "name", None)], "table_name string, rule string, columns string, argument string")
    assert read_rules(stored) == [Rule("t", "filled", "name")]
    table, read = _tables(spark)
    with pytest.raises(ValueError, match="unknown rule 'shiny'"):
        breaking_rows(table, [Rule("t", "shiny", "name")], read)
