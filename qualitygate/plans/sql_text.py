"""Builders for the DuckDB statements that state what the rule queries return.

DuckDB's one-argument ``trim`` also strips no-break spaces, so the rules use
``trim(v, ' ')``, which matches Spark's space-only trim.
"""

from __future__ import annotations

from typing import Sequence

ALL_RULES = ("isNotNull", "isNotBlank", "notContainsInvalidValue", "notContainsBlankString")

# The employee and payroll rule sets of the configuration the statements describe:
# (field, rules, error message) per enabled field in position order.
EMPLOYEE_CHECKS = (
    ("id", ALL_RULES, "id is missing or holds a placeholder"),
    ("name", ALL_RULES, "name is missing or holds a placeholder"),
    ("age", ALL_RULES, "age is missing or holds a placeholder"),
    ("salary", ALL_RULES, "salary is missing or holds a placeholder"),
    ("department", ALL_RULES, "department is missing or holds a placeholder"),
    ("experience_years", ALL_RULES, "experience_years is missing or holds a placeholder"),
    ("performance_rating", ALL_RULES, "performance_rating is missing or holds a placeholder"),
    ("location", ALL_RULES, "location is missing or holds a placeholder"),
    ("education", ALL_RULES, "education is missing or holds a placeholder"),
    ("bonus", ("isNotBlank", "notContainsInvalidValue", "notContainsBlankString"), "bonus is blank or holds a placeholder"),
)
PAYROLL_CHECKS = (
    ("employee_id", ALL_RULES, "employee_id is missing"),
    ("pay_period", ("isNotNull", "isNotBlank"), "pay_period is missing"),
    ("gross_pay", ("isNotNull", "isNotBlank", "notContainsInvalidValue"), "gross_pay is missing"),
    ("currency", ALL_RULES, "currency is missing"),
    ("cost_center", ("isNotBlank",), None),
)


def rule_sql(rule: str, v: str) -> str:
    return {
        "isNotNull": f"({v} IS NOT NULL)",
        "isNotBlank": f"(trim({v}, ' ') <> '')",
        "notContainsInvalidValue": f"(trim({v}, ' ') <> 'NO_VALUE')",
        "notContainsBlankString": f"(trim({v}, ' ') <> 'BLANK')",
    }[rule]


def ok_sql(v: str, rules: Sequence[str]) -> str:
    return "(" + " AND ".join(rule_sql(r, v) for r in rules) + ")"


def verdict_sql(v: str, rules: Sequence[str]) -> str:
    return f"CASE WHEN {ok_sql(v, rules)} THEN 'Yes' ELSE 'No' END"


def failed_rules_sql(v: str, rules: Sequence[str]) -> str:
    parts = [f"CASE WHEN NOT {rule_sql(r, v)} THEN ['{r}'] ELSE []::VARCHAR[] END" for r in rules]
    expr = parts[0]
    for p in parts[1:]:
        expr = f"list_concat({expr}, {p})"
    return f"CASE WHEN NOT {ok_sql(v, rules)} THEN {expr} END"


def any_invalid_sql(checks) -> str:
    return "(" + " OR ".join(f"NOT coalesce({ok_sql(f, r)}, false)" for f, r, _ in checks) + ")"


def verdict_pairs_sql(checks) -> str:
    return ",\n  ".join(
        f"{verdict_sql(f, r)} AS {f}_isValid, {failed_rules_sql(f, r)} AS {f}_invalidStatus" for f, r, _ in checks
    )
