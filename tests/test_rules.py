"""Rule truth table, verdict and reason columns, and plan shape of validation."""

import re

import pytest
from pyspark.sql import functions as F

from qualitygate.functions import rules as R
from qualitygate.operators.validate import failed_field_list, validate_pass_fail, validate_table
from qualitygate.spec import KNOWN_RULES, FieldSpec, RuleSet, RuleSetError

# One row per value of the truth table: (case, value, passes per rule, verdict, reasons).
NBSP = "\u00a0"
TRUTH = [
    (1, "abc", (True, True, True, True), "Yes", None),
    (2, None, (False, None, None, None), "No", ["isNotNull"]),
    (3, "", (True, False, True, True), "No", ["isNotBlank"]),
    (4, "   ", (True, False, True, True), "No", ["isNotBlank"]),
    (5, "NO_VALUE", (True, True, False, True), "No", ["notContainsInvalidValue"]),
    (6, " NO_VALUE ", (True, True, False, True), "No", ["notContainsInvalidValue"]),
    (7, "BLANK", (True, True, True, False), "No", ["notContainsBlankString"]),
    (8, " BLANK ", (True, True, True, False), "No", ["notContainsBlankString"]),
    (9, "blank", (True, True, True, True), "Yes", None),
    (10, "xNO_VALUEx", (True, True, True, True), "Yes", None),
    (11, "\t", (True, True, True, True), "Yes", None),
    (12, NBSP, (True, True, True, True), "Yes", None),
    (13, "NO_VALUE" + NBSP, (True, True, True, True), "Yes", None),
    (14, "No_Value", (True, True, True, True), "Yes", None),
]


@pytest.fixture(scope="module")
def values(spark):
    return spark.createDataFrame([(c, v) for c, v, *_ in TRUTH], "case_id int, value string")


def test_each_rule_matches_truth_table(values):
    exprs = [R.rule(r, F.col("value")).alias(r) for r in KNOWN_RULES]
    got = {r["case_id"]: tuple(r[k] for k in KNOWN_RULES) for r in values.select("case_id", *exprs).collect()}
    for case, _, passes, _, _ in TRUTH:
        assert got[case] == passes, case


def test_verdict_and_reasons_with_all_rules(values):
    rs = RuleSet("t", (FieldSpec("value", KNOWN_RULES),))
    out = {r["case_id"]: r for r in validate_table(values, rs).collect()}
    for case, _, _, verdict, reasons in TRUTH:
        assert out[case]["value_isValid"] == verdict, case
        assert out[case]["value_invalidStatus"] == reasons, case


def test_null_without_not_null_rule_is_no_with_null_reason(values):
    rs = RuleSet("t", (FieldSpec("value", KNOWN_RULES[1:]),))
    row = validate_table(values, rs).where("case_id = 2").first()
    assert row["value_isValid"] == "No"
    assert row["value_invalidStatus"] is None


def test_pass_fail_and_failure_reason(values):
    rs = RuleSet("t", (FieldSpec("value", KNOWN_RULES[1:], error_message="bad value"),))
    out = {r["case_id"]: r for r in validate_pass_fail(values, rs).collect()}
    assert out[1]["validation_status_value"] == "PASS" and out[1]["failure_reason_value"] is None
    assert out[2]["validation_status_value"] == "FAIL" and out[2]["failure_reason_value"] == "bad value"
    assert out[3]["failure_reason_value"] == "bad value"


def test_default_failure_message_when_none_configured(values):
    rs = RuleSet("t", (FieldSpec("value", ("isNotNull",)),))
    row = validate_pass_fail(values, rs).where("case_id = 2").first()
    assert row["failure_reason_value"]


def test_failed_fields_list_keeps_order_and_is_null_when_all_pass(spark):
    df = spark.createDataFrame([("x", None, "BLANK"), ("x", "y", "z")], "a string, b string, c string")
    rs = RuleSet.uniform("t", ["a", "b", "c"])
    rows = failed_field_list(df, rs, ["a"]).collect()
    assert rows[0]["failed_fields"] == ["b", "c"] and rows[0]["failed_count"] == 2
    assert rows[1]["failed_fields"] is None and rows[1]["failed_count"] == 0


def test_disabled_field_gets_no_columns_even_with_unknown_rule(values):
    rs = RuleSet(
        "t",
        (FieldSpec("value", KNOWN_RULES), FieldSpec("missing", ("isKnownManager",), flag=False, position=2)),
    )
    out = validate_table(values, rs)
    assert out.columns == ["value_isValid", "value_invalidStatus", "case_id", "value"]


@pytest.mark.parametrize(
    "spec",
    [
        (FieldSpec("value", ("isNotNull", "isSomethingElse")),),
        (FieldSpec("value", ()),),
        (FieldSpec("nope", ("isNotNull",)),),
        (),
    ],
)
def test_bad_rule_sets_fail_before_reading(values, spec):
    with pytest.raises(RuleSetError):
        validate_table(values, RuleSet("t", spec))


def test_typed_columns_are_checked_through_their_text(spark):
    df = spark.createDataFrame([(1, 2.5), (None, None)], "n int, x double")
    out = validate_table(df, RuleSet.uniform("t", ["n", "x"])).collect()
    assert out[0]["n_isValid"] == "Yes" and out[1]["n_invalidStatus"] == ["isNotNull"]


def test_validation_has_no_python_and_no_shuffle(values):
    rs = RuleSet.uniform("t", ["value"])
    plan = validate_table(values, rs)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange" not in plan


def test_rule_set_from_json_layout():
    text = """{"validationFields": {"employee": [
        {"name": "id", "validationRule": ["isNotNull"], "errorMessage": "m", "dataType": "string", "flag": true},
        {"name": "x", "validationRule": ["other"], "errorMessage": "m", "dataType": "string", "flag": false}]}}"""
    rs = RuleSet.from_json(text, "employee")
    assert [f.name for f in rs.enabled] == ["id"]
    assert rs.problems(["id"]) == []


def test_verdicts_of_many_fields_are_compiled(spark):
    fields = [f"f{i}" for i in range(12)]
    df = spark.createDataFrame([("x",) * 12], ", ".join(f"{f} string" for f in fields)).select(*fields)
    plan = validate_table(df, RuleSet.uniform("t", fields))._jdf.queryExecution().executedPlan()
    code = spark._jvm.org.apache.spark.sql.execution.debug.package.codegenString(plan)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    # The JVM never compiles a method of more than 8000 bytes.
    assert sizes and max(sizes) < 8000
