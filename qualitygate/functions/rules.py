"""Rule predicates and the verdict columns built from them.

Every rule works on a value's text form trimmed of leading and trailing
U+0020 spaces only (Spark's ``trim``); tabs and no-break spaces stay.  Rules
use SQL three-valued logic: on a NULL value ``isNotNull`` is false and the other
three are unknown.  A field's verdict is ``Yes`` only when every rule is true,
so an unknown rule makes the verdict ``No`` without naming a failed rule.

All expressions are built-in Catalyst expressions and stay inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from qualitygate.spec import KNOWN_RULES, RuleSet, RuleSetError

# Placeholder words that the rules reject, compared after trimming spaces.
INVALID_VALUE = "NO_VALUE"
BLANK_KEYWORD = "BLANK"

YES, NO = "Yes", "No"
PASS, FAIL = "PASS", "FAIL"


def col(name: str) -> Column:
    """A column by exact name, safe for names holding dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def text(c: Column) -> Column:
    """The value as text; typed columns are checked through their string form."""
    return c.cast("string")


def rule_not_null(c: Column) -> Column:
    return c.isNotNull()


def rule_not_blank(c: Column) -> Column:
    return F.trim(text(c)) != F.lit("")


def rule_not_invalid_value(c: Column) -> Column:
    return F.trim(text(c)) != F.lit(INVALID_VALUE)


def rule_not_blank_keyword(c: Column) -> Column:
    return F.trim(text(c)) != F.lit(BLANK_KEYWORD)


_RULES = {
    "isNotNull": rule_not_null,
    "isNotBlank": rule_not_blank,
    "notContainsInvalidValue": rule_not_invalid_value,
    "notContainsBlankString": rule_not_blank_keyword,
}
assert tuple(_RULES) == KNOWN_RULES
# The trimmed text that each rule but isNotNull rejects.
_REJECTED = {"isNotBlank": "", "notContainsInvalidValue": INVALID_VALUE, "notContainsBlankString": BLANK_KEYWORD}


def rule(name: str, c: Column) -> Column:
    """The predicate of a named rule on column ``c``; true means the value passes."""
    try:
        return _RULES[name](c)
    except KeyError:
        raise RuleSetError(f"unknown rule {name!r}") from None


def field_ok(c: Column, rules: Sequence[str]) -> Column:
    """AND of a field's rules (three-valued: NULL when none is false but one is unknown).

    The rejected texts are looked up together: a comparison for each rule makes the generated
    code of many fields too large for the JVM to compile.
    """
    if not rules:
        raise RuleSetError("a checked field needs at least one rule")
    checks = [rule(r, c) for r in dict.fromkeys(rules) if r not in _REJECTED]
    rejected = [_REJECTED[r] for r in dict.fromkeys(rules) if r in _REJECTED]
    if rejected:
        checks.append(~F.trim(text(c)).isin(*rejected))
    return reduce(lambda a, b: a & b, checks)


def verdict(c: Column, rules: Sequence[str]) -> Column:
    """``Yes`` when every rule is true, else ``No``; never NULL."""
    return F.when(field_ok(c, rules), F.lit(YES)).otherwise(F.lit(NO))


def failed_rules(c: Column, rules: Sequence[str]) -> Column:
    """Names of the rules that are false, in rule order; NULL when none is false.

    The rules reject different values, so at most one is false, though a rule may be listed
    twice.  Its names are then a constant, which keeps the generated code small.
    """
    found = [F.when(~rule(r, c), F.array(*[F.lit(r)] * list(rules).count(r))) for r in dict.fromkeys(rules)]
    return F.coalesce(*found)


def pass_fail(c: Column, rules: Sequence[str]) -> Column:
    """``PASS`` exactly where ``verdict`` is ``Yes``, else ``FAIL``."""
    return F.when(field_ok(c, rules), F.lit(PASS)).otherwise(F.lit(FAIL))


def failure_reason(c: Column, rules: Sequence[str], message: str) -> Column:
    """NULL when the field passes, else the field's failure message."""
    return F.when(field_ok(c, rules), F.lit(None).cast("string")).otherwise(F.lit(message))


def verdict_columns(rule_set: RuleSet) -> list[Column]:
    """``<f>_isValid`` and ``<f>_invalidStatus`` per enabled field, in position order.

    The verdict is taken from the reason: Spark then computes that once, in a method of its
    own, which keeps the row's method small enough for the JVM to compile.
    """
    out: list[Column] = []
    for f in rule_set.enabled:
        c, failed = col(f.name), failed_rules(col(f.name), f.rules)
        out.append(F.when(failed.isNull() & c.isNotNull(), F.lit(YES)).otherwise(F.lit(NO)).alias(f.verdict_column))
        out.append(failed.alias(f.reason_column))
    return out


def pass_fail_columns(rule_set: RuleSet) -> list[Column]:
    """``validation_status_<f>`` and ``failure_reason_<f>`` per enabled field."""
    out: list[Column] = []
    for f in rule_set.enabled:
        c = col(f.name)
        out.append(pass_fail(c, f.rules).alias(f"validation_status_{f.name}"))
        out.append(failure_reason(c, f.rules, f.message).alias(f"failure_reason_{f.name}"))
    return out


def all_fields_ok(rule_set: RuleSet) -> Column:
    """True when every enabled field's verdict is ``Yes``; never NULL."""
    oks = [F.coalesce(field_ok(col(f.name), f.rules), F.lit(False)) for f in rule_set.enabled]
    return reduce(lambda a, b: a & b, oks) if oks else F.lit(True)


def any_invalid(rule_set: RuleSet) -> Column:
    """True when at least one enabled field gets ``No``; never NULL."""
    return ~all_fields_ok(rule_set)


def failed_fields(rule_set: RuleSet) -> Column:
    """Enabled field names whose verdict is ``No``, in order; NULL when all pass."""
    empty = F.array().cast("array<string>")
    parts = [
        F.when(F.coalesce(field_ok(col(f.name), f.rules), F.lit(False)), empty).otherwise(
            F.array(F.lit(f.name))
        )
        for f in rule_set.enabled
    ]
    if not parts:
        return F.lit(None).cast("array<string>")
    return F.when(any_invalid(rule_set), F.concat(*parts))


def check_columns_exist(rule_set: RuleSet, columns: Sequence[str]) -> None:
    """Fail fast, before any data is read, when the rule set cannot apply to ``columns``."""
    rule_set.require_valid(columns)
