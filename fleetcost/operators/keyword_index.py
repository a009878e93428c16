"""First matching keyword rule for any number of rules, by an index of short character runs.

A keyword can only occur in a text that holds each of its character runs. Every
rule is therefore listed under one run of three characters, the one that the
fewest rules share (shorter keywords under themselves). A join of the texts'
runs with that index finds the few rules worth comparing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 3


def _runs(text: Column, length: int) -> Column:
    """All runs of ``length`` characters in a text, overlapping ones too."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1))


def first_matches(texts: DataFrame, rules: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """For every different text that holds a keyword, the smallest ``rule_order`` among its rules.

    ``texts`` has a column ``text`` and ``rules`` have ``needle`` and
    ``rule_order``; both are compared as they are. Columns named in ``within``
    must be equal too, so each workbook can bring its own rules. Rules with a
    null or empty keyword match nothing.
    """
    usable = rules.filter(F.length("needle") > 0).select(*within, "needle", "rule_order")
    own = F.when(F.length("needle") < RUN, F.array("needle")).otherwise(F.array_distinct(_runs(F.col("needle"), RUN)))
    listed = usable.select("*", F.explode(own).alias("run"))
    shared = listed.groupBy(*within, "run").agg(F.count("*").alias("rules"))
    rarest = F.min_by("run", F.struct("rules", "run")).alias("run")
    index = listed.join(shared, [*within, "run"]).groupBy(*within, "needle", "rule_order").agg(rarest)
    held = F.array_distinct(F.concat(*[_runs(F.col("text"), n) for n in range(1, RUN + 1)]))
    found = texts.select(*within, "text").distinct().select("*", F.explode(held).alias("run")).join(index, [*within, "run"])
    return found.filter(F.contains("text", "needle")).groupBy(*within, "text").agg(F.min("rule_order").alias("rule_order"))
