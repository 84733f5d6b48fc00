"""Audits of landed files on made-up lines."""

from qualitygate.operators.feed_audit import rule_failures_by_file
from qualitygate.spec import RuleSet

FIELDS = [f"f{i}" for i in range(20)]


def test_failures_of_many_rules_keep_a_line_small(spark):
    # Made-up lines: the first one comes twice and is bad only once, in its last field.
    lines = [("a", 1, *["x"] * 20), ("a", 1, *["x"] * 19, "BLANK"), ("a", 2, None, *["x"] * 19), ("b", 1, *["x"] * 20)]
    df = spark.createDataFrame(lines, ", ".join(["src_file string", "line_no int", *[f"{f} string" for f in FIELDS]]))
    found = rule_failures_by_file(df, RuleSet.uniform("t", FIELDS))
    rows = {(r["src_file"], r["field_name"], r["rule_name"]): (r["lines"], r["failed"], r["invalid_lines"]) for r in found.collect()}
    assert len(rows) == 2 * 20 * 4
    bad = {k: v for k, v in rows.items() if v[1] or v[2]}
    others = {("a", f, r): (2, 0, 1) for f in ("f0", "f19") for r in ("isNotNull", "isNotBlank", "notContainsInvalidValue", "notContainsBlankString")}
    assert bad == others | {("a", "f0", "isNotNull"): (2, 1, 1), ("a", "f19", "notContainsBlankString"): (2, 1, 1)}
    # 100 flags of a line take two numbers.
    per_line = found._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [src_file#")[-1].splitlines()[0]
    assert per_line.count("bit_or(") == 2
