"""Rules, issue tables, quarantine routing and run metrics.

A rule is a name, a severity and a Column predicate that is true when a row breaks it. Rules are evaluated
together in one projection: each row gets an array of the rules it breaks, which is exploded into the issue
table or tested for errors when routing. No rule needs a shuffle; join-based checks (orphans, duplicates)
produce issue rows of the same shape and are added with ``unionByName``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

ERROR = "error"
WARNING = "warning"
ISSUE_SCHEMA = "struct<rule:string,severity:string,value:string>"


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    broken: Column
    value: Column | None = None


def _issue_array(rules: list[Rule]) -> Column:
    items = [F.when(F.coalesce(r.broken, F.lit(False)),
                    F.struct(F.lit(r.name).alias("rule"), F.lit(r.severity).alias("severity"),
                             (r.value.cast("string") if r.value is not None else F.lit(None).cast("string"))
                             .alias("value")))
             for r in rules]
    return F.array_compact(F.array(*items)) if items else F.array().cast(f"array<{ISSUE_SCHEMA}>")


def with_issues(df: DataFrame, rules: list[Rule], name: str = "issues") -> DataFrame:
    """Add the array of issues each row raises."""
    return df.withColumn(name, _issue_array(rules))


def issue_log(df: DataFrame, key: list[str], rules: list[Rule]) -> DataFrame:
    """One row per (row key, broken rule): the key columns, rule, severity and the offending value."""
    return with_issues(df, rules, "_issues").select(*key, F.inline("_issues"))


def route(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``errors`` and ``warnings`` (sorted rule names) and ``accepted`` (no error)."""
    issues = _issue_array(rules)

    def names(severity: str) -> Column:
        return F.array_sort(F.transform(F.filter(issues, lambda i: i["severity"] == severity),
                                        lambda i: i["rule"]))

    return (df.withColumn("errors", names(ERROR)).withColumn("warnings", names(WARNING))
            .withColumn("accepted", F.size("errors") == 0))


def quarantine(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Split rows into accepted (no error, warnings allowed) and rejected (with their errors)."""
    routed = route(df, rules)
    return routed.where("accepted"), routed.where(~F.col("accepted"))


def rule_counts(routed_or_issues: DataFrame, rules: list[Rule]) -> DataFrame:
    """How many rows break each rule, zero included, from a routed frame (``errors`` and ``warnings``)."""
    aggs = [F.count(F.lit(1)).alias("read"),
            F.count_if(F.col("accepted")).cast("bigint").alias("accepted"),
            F.count_if(~F.col("accepted")).cast("bigint").alias("rejected")]
    for r in rules:
        col = "errors" if r.severity == ERROR else "warnings"
        aggs.append(F.count_if(F.array_contains(col, r.name)).cast("bigint").alias(r.name))
    wide = routed_or_issues.agg(*aggs)
    names = ["read", "accepted", "rejected"] + [r.name for r in rules]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).cast("bigint").alias("value")) for n in names]))
        .alias("_m")).select("_m.metric", "_m.value")


def observed(df: DataFrame, stage: str) -> tuple[DataFrame, Observation]:
    """Attach row metrics (rows, accepted, rejected) that are filled when an action runs the frame.

    The counts travel with the tasks' results to the driver, so they cost no extra pass over the data.
    """
    obs = Observation(stage)
    metrics = [F.count(F.lit(1)).alias("rows")]
    if "accepted" in df.columns:
        metrics += [F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")]
    return df.observe(obs, *metrics), obs
