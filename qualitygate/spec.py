"""Declarative rule sets and run targets.

A rule set is an ordered list of field specs.  Each enabled field names one or
more rules; each rule is a predicate on the field's text that is true when the
value passes.  Disabled fields produce no verdict columns and are never checked,
so they may name unknown rules or absent columns.

Rule sets and targets are small configuration tables (one row per configured
field or target); they are read to the driver once per run to build column
expressions.  Their size is bounded by the configuration, not by the data.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

# The four rule names a field may list, in the order they are documented.
KNOWN_RULES = ("isNotNull", "isNotBlank", "notContainsInvalidValue", "notContainsBlankString")

# Problem codes reported by RuleSet.problems and the rule_spec_check query.
NO_RULE_SET = "no_rule_set"
EMPTY_RULES = "empty_rules"
UNKNOWN_RULE = "unknown_rule"
MISSING_COLUMN = "missing_column"


class RuleSetError(ValueError):
    """Raised when a rule set cannot be applied; raised before any data is read."""


@dataclass(frozen=True)
class FieldSpec:
    """One configured field: its rules, failure message and on/off flag."""

    name: str
    rules: tuple[str, ...]
    error_message: str | None = None
    data_type: str = "string"
    flag: bool = True
    position: int = 0

    @property
    def verdict_column(self) -> str:
        return f"{self.name}_isValid"

    @property
    def reason_column(self) -> str:
        return f"{self.name}_invalidStatus"

    @property
    def message(self) -> str:
        """Failure text: the configured message, or the rules that the field has to pass."""
        return self.error_message or f"{self.name} has to pass {', '.join(self.rules)}"


@dataclass(frozen=True)
class Problem:
    table_name: str
    field_name: str | None
    rule_name: str | None
    problem: str

    def describe(self) -> str:
        if self.problem == NO_RULE_SET:
            return f"{self.table_name}: no enabled field in its rule set"
        if self.problem == EMPTY_RULES:
            return f"{self.table_name}.{self.field_name}: enabled field lists no rule"
        if self.problem == UNKNOWN_RULE:
            return f"{self.table_name}.{self.field_name}: unknown rule {self.rule_name!r}"
        return f"{self.table_name}.{self.field_name}: column missing from the source"


@dataclass(frozen=True)
class RuleSet:
    """The ordered field specs of one checked table."""

    table_name: str
    fields: tuple[FieldSpec, ...] = field(default_factory=tuple)

    @property
    def enabled(self) -> tuple[FieldSpec, ...]:
        return tuple(f for f in self.fields if f.flag)

    def problems(self, columns: Sequence[str] | None = None) -> list[Problem]:
        """Every reason this rule set cannot be applied to a table with ``columns``."""
        out: list[Problem] = []
        enabled = self.enabled
        if not enabled:
            return [Problem(self.table_name, None, None, NO_RULE_SET)]
        for f in enabled:
            if not f.rules:
                out.append(Problem(self.table_name, f.name, None, EMPTY_RULES))
            for r in f.rules:
                if r not in KNOWN_RULES:
                    out.append(Problem(self.table_name, f.name, r, UNKNOWN_RULE))
            if columns is not None and f.name not in columns:
                out.append(Problem(self.table_name, f.name, None, MISSING_COLUMN))
        return out

    def require_valid(self, columns: Sequence[str] | None = None) -> "RuleSet":
        problems = self.problems(columns)
        if problems:
            raise RuleSetError("; ".join(p.describe() for p in problems))
        return self

    @classmethod
    def from_dicts(cls, table_name: str, entries: Iterable[Mapping]) -> "RuleSet":
        """Build from dicts shaped like ``{"name", "validationRule", "errorMessage", "dataType", "flag"}``.

        This is the JSON layout of a ``validationFields.<table>`` list; list
        order gives the field positions.
        """
        specs = []
        for i, e in enumerate(entries, start=1):
            specs.append(
                FieldSpec(
                    name=e["name"],
                    rules=tuple(e.get("validationRule") or ()),
                    error_message=e.get("errorMessage"),
                    data_type=e.get("dataType", "string"),
                    flag=bool(e.get("flag", True)),
                    position=int(e.get("position", i)),
                )
            )
        return cls(table_name, tuple(sorted(specs, key=lambda s: s.position)))

    @classmethod
    def from_json(cls, text: str, table_name: str) -> "RuleSet":
        doc = json.loads(text)
        fields = doc.get("validationFields", doc).get(table_name)
        if fields is None:
            raise RuleSetError(f"no rule set named {table_name!r}")
        return cls.from_dicts(table_name, fields)

    @classmethod
    def uniform(cls, table_name: str, columns: Sequence[str], rules: Sequence[str] = KNOWN_RULES) -> "RuleSet":
        """The same rules on every column, in column order."""
        return cls(
            table_name,
            tuple(FieldSpec(c, tuple(rules), position=i) for i, c in enumerate(columns, start=1)),
        )


@dataclass(frozen=True)
class Target:
    """A table a run checks: where its rows come from and how its outputs are keyed."""

    table_name: str
    source_table: str
    key_columns: tuple[str, ...]
    partition_columns: tuple[str, ...]
    run_order: int = 0


def load_rule_sets(rule_spec: DataFrame) -> dict[str, RuleSet]:
    """Read a rule-spec table (one row per configured field) into rule sets.

    The table is configuration: it is collected to the driver, which is safe
    because its size is fixed by the number of configured fields.
    """
    rows = rule_spec.select(
        "table_name", "field_name", "validation_rules", "error_message", "data_type", "flag", "position"
    ).collect()
    grouped: dict[str, list[FieldSpec]] = {}
    for r in rows:
        grouped.setdefault(r["table_name"], []).append(
            FieldSpec(
                name=r["field_name"],
                rules=tuple(r["validation_rules"] or ()),
                error_message=r["error_message"],
                data_type=r["data_type"],
                flag=bool(r["flag"]),
                position=int(r["position"]),
            )
        )
    return {
        t: RuleSet(t, tuple(sorted(specs, key=lambda s: (s.position, s.name))))
        for t, specs in grouped.items()
    }


def load_targets(check_target: DataFrame) -> list[Target]:
    """Read the check-target table (one row per target) in run order."""
    rows = check_target.select(
        "table_name", "source_table", "key_columns", "partition_columns", "run_order"
    ).collect()
    targets = [
        Target(
            table_name=r["table_name"],
            source_table=r["source_table"],
            key_columns=tuple(r["key_columns"]),
            partition_columns=tuple(r["partition_columns"]),
            run_order=int(r["run_order"]),
        )
        for r in rows
    ]
    return sorted(targets, key=lambda t: (t.run_order, t.table_name))
