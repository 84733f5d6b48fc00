"""The duplicate split equals a brute-force version on random small tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from qualitygate.operators.salted_split import SaltedSplit

IDS = st.sampled_from([None, "1", "2", " 1", "01", "NO_VALUE", "0", "a"])
VALUES = st.sampled_from([None, "", "x", "y", " x", "BLANK", "é"])
ROWS = st.lists(st.tuples(IDS, VALUES, VALUES), min_size=0, max_size=40)


def nulls_first(record):
    return tuple((v is not None, v or "") for v in record)


def brute_force_split(rows):
    distinct = set(rows)
    by_id = {}
    for r in distinct:
        by_id.setdefault(r[0], []).append(r)
    unique, duplicate = set(), set()
    for key, recs in by_id.items():
        if key is None:
            first = min(recs, key=nulls_first)
            unique.add(first)
            duplicate.update(r for r in recs if r != first)
        elif len(recs) == 1:
            unique.add(recs[0])
        else:
            duplicate.update(recs)
    return unique, duplicate


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_split_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "id string, a string, b string")
    out = SaltedSplit(df, ["id"]).sides().collect()
    unique = {(r["id"], r["a"], r["b"]) for r in out if r["side"] == "unique"}
    duplicate = {(r["id"], r["a"], r["b"]) for r in out if r["side"] == "duplicate"}
    assert len(out) == len(unique) + len(duplicate)
    assert (unique, duplicate) == brute_force_split(rows)
    # No non-NULL id on both sides.
    assert not ({r[0] for r in unique if r[0] is not None} & {r[0] for r in duplicate if r[0] is not None})


PIECES = st.sampled_from(["", " ", "\t", "\u00a0", "NO_VALUE", "BLANK", "blank", "x", "No_Value"])
TEXT = st.one_of(st.none(), st.lists(PIECES, max_size=4).map("".join))
RULE_LISTS = st.lists(
    st.sampled_from(["isNotNull", "isNotBlank", "notContainsInvalidValue", "notContainsBlankString"]),
    min_size=1,
    max_size=4,
)


def brute_force_rule(rule, v):
    if rule == "isNotNull":
        return v is not None
    if v is None:
        return None
    t = v.strip(" ")
    return {"isNotBlank": t != "", "notContainsInvalidValue": t != "NO_VALUE", "notContainsBlankString": t != "BLANK"}[rule]


def brute_force_verdict(rules, v):
    results = [brute_force_rule(r, v) for r in rules]
    if all(x is True for x in results):
        return "Yes", None
    failed = [r for r, x in zip(rules, results) if x is False]
    return "No", (failed or None)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(TEXT, min_size=1, max_size=30), rules=RULE_LISTS)
def test_verdicts_match_brute_force(spark, values, rules):
    from qualitygate.operators.validate import validate_table
    from qualitygate.spec import FieldSpec, RuleSet

    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = validate_table(df, RuleSet("t", (FieldSpec("v", tuple(rules)),))).collect()
    for r in out:
        assert (r["v_isValid"], r["v_invalidStatus"]) == brute_force_verdict(rules, r["v"]), (r["v"], rules)
