"""Payroll cost per month, department and currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qualitygate.functions.records import strip_unicode_space

AMOUNT = r"^-?[0-9]+\.[0-9]{2}$"
MONTH = r"^([0-9]{4})[-/]?(0[1-9]|1[0-2])$"


def department_cost(lines: DataFrame, staff: DataFrame) -> DataFrame:
    """(pay_month, department, currency, lines, employees, total_pay, unreadable_amounts) of payroll ``lines``.

    A line's department is that of the record in ``staff`` (id, department; ids are
    unique) with its employee_id, else NULL.  Values are stripped of white space at
    their ends; currencies are in upper case, departments in lower case, and empty text
    counts as NULL.  ``pay_month`` is NULL where a pay period can't be read.  Amounts
    add up exactly; those that aren't plain numbers with two decimals are counted instead.
    """
    placed = lines.join(staff.select(F.col("id").alias("employee_id"), "department"), "employee_id", "left")
    period, amount = strip_unicode_space(F.col("pay_period")), strip_unicode_space(F.col("gross_pay"))
    read = placed.select(
        F.when(period.rlike(MONTH), F.regexp_replace(period, MONTH, "$1-$2")).alias("pay_month"),
        F.nullif(F.lower(strip_unicode_space(F.col("department"))), F.lit("")).alias("department"),
        F.nullif(F.upper(strip_unicode_space(F.col("currency"))), F.lit("")).alias("currency"),
        "employee_id",
        F.when(amount.rlike(AMOUNT), amount).try_cast("decimal(38,2)").alias("amount"),
    )
    keys = ["pay_month", "department", "currency"]
    # Each employee's lines are added up first, so the distinct employees need no second pass.
    own = read.groupBy(*keys, "employee_id").agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("pay"), F.count("amount").alias("readable"))
    return own.groupBy(*keys).agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("employees"),
        F.sum("pay").cast("decimal(38,2)").alias("total_pay"),
        (F.sum("lines") - F.sum("readable")).alias("unreadable_amounts"),
    )
