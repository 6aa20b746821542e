"""Build tables under rules that warn, drop rows or refuse the update, and count what they find."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.plans import finance, silver
from tillroll.plans.star import Layers
from tillroll.sources.tables import materialise, write_table

WARN, DROP, FAIL = "warn", "drop", "fail"
# What each check of a till line asks for, in the order of the checks.
TILL_LINE_RULES = ["has_store", "valid_date", "known_type", "has_item", "plausible_quantity", "has_rate"]


@dataclass(frozen=True)
class Expectation:
    """A rule on rows.  ``holds`` that is NULL counts as broken."""

    name: str
    holds: Column
    action: str

    @property
    def met(self) -> Column:
        return F.coalesce(self.holds, F.lit(False))


def rule_counts(rows: DataFrame, rules: Sequence[Expectation]) -> DataFrame:
    """Passed and failed rows of each rule, in one pass; rows dropped by a rule are not tested by later ones."""
    left, results = F.lit(True), []
    for rule in rules:
        results.append(F.struct(F.lit(rule.name).alias("expectation"), F.lit(rule.action).alias("action"),
                                F.count_if(left & rule.met).alias("passed_rows"),
                                F.count_if(left & ~rule.met).alias("failed_rows")))
        if rule.action == DROP:
            left = left & rule.met
    counted = rows.agg(F.array(*results).alias("rules")).select(F.inline("rules"))
    return counted.withColumn("update_refused", (F.col("action") == FAIL) & (F.col("failed_rows") > 0))


def build_table(rows: DataFrame, rules: Sequence[Expectation], path: str,
                finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Write ``finish`` of the rows that no rule drops to ``path`` and return the counts of each rule.

    If a rule that must not fail is broken, the stored table stays as it was.  Rows are
    computed once, for the counts and the table alike.
    """
    rows = materialise(rows)
    counts = materialise(rule_counts(rows, rules))
    if counts.where("update_refused").first() is None:
        kept = reduce(DataFrame.where, [rule.met for rule in rules if rule.action == DROP], rows)
        write_table(finish(kept), path)
    return counts


def build_expectations(layers: Layers, root: str) -> DataFrame:
    """Build the calendar, the products and the till lines under ``root``; one row per rule."""
    feed = layers.raw["finance_calendar"]
    dates = feed.select(F.coalesce(F.trim("cal_dt"), F.lit("")).alias("cal_dt")).distinct()
    till_rules = [Expectation(name, ~F.coalesce(broken, F.lit(False)), DROP)
                  for name, (broken, _) in zip(TILL_LINE_RULES, silver.till_line_faults(), strict=True)]
    built = {
        "fiscal_calendar": (dates, [Expectation("valid_date", finance.calendar_day("cal_dt").isNotNull(), FAIL)],
                            lambda _: finance.calendar_days(feed)),
        "product": (layers.product, [Expectation("has_hierarchy", F.col("department").isNotNull(), WARN)],
                    lambda rows: rows),
        "pos_sales_line": (layers.pos_checked, till_rules, silver.pos_sales_line),
    }
    counts = [build_table(rows, rules, f"{root}/{name}", finish).select(F.lit(name).alias("table_name"), "*")
              for name, (rows, rules, finish) in built.items()]
    return reduce(DataFrame.unionByName, counts)
