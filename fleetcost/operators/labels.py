"""Subsystem labelling: keyword rules, job-code lookup, and audits of both.

Keyword rules come from a mapping sheet: an ordered list of (keyword,
subsystem, system). A work order takes the first rule, in sheet order, whose
normalised keyword occurs in its normalised description; the first rule wins,
not the longest keyword, and a matching rule with an empty target still wins.

The rule sheet is a small dimension, so its rules are compiled into one
CASE expression over the description. Facts are never shuffled for labelling:
each row is labelled where it is read, and the CASE stops at the first
matching rule. The sheet's size is checked; beyond one chunk the rules are
split into ordered chunks whose first hits are combined in order, and a sheet
too long to compile is joined through an index of character runs. Both give
the same first match.

The normalised description is bound once per row as a lambda variable and
the CASE tests that variable. Written as a plain column, the optimizer would
copy the normalising regular expression into every rule's test whenever a
filter on the label is pushed below the projection, running it once per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.columns import normalize_text, subsystem_slug, zero_if_missing
from fleetcost.operators.joins import bounded_broadcast
from fleetcost.operators.keyword_index import first_matches
from fleetcost.operators.work_orders import ORDER_KEY, RAW_COSTS, VERSION_TS, current_versions, distinct_versions

RULE_CHUNK = 400
MAX_RULES = 20_000


class KeywordRules:
    """The usable rules of a mapping sheet, in sheet order.

    Rules whose keyword is null or blank after normalising are ignored. Up to
    ``max_rules`` of them are compiled into expressions; ``table`` holds any number.
    """

    def __init__(self, keyword_rules: DataFrame, max_rules: int = MAX_RULES):
        self.table = keyword_rules.select(
            "rule_order", normalize_text("keyword").alias("needle"), "subsystem", "system"
        ).where(F.col("needle").isNotNull() & (F.length("needle") > 0))
        rows = self.table.orderBy("rule_order").limit(max_rules + 1).collect()
        self.compiled = len(rows) <= max_rules
        self._rows = [(r.rule_order, r.needle, r.subsystem, r.system) for r in rows]

    @property
    def rules(self) -> list[tuple]:
        if not self.compiled:
            raise ValueError(f"more than {len(self._rows) - 1} keyword rules are too many to compile into one expression")
        return self._rows

    def _chunks(self):
        for start in range(0, len(self.rules), RULE_CHUNK):
            yield self.rules[start : start + RULE_CHUNK]

    def first_rule_order(self, text: Column) -> Column:
        """rule_order of the first rule matching the normalised ``text``; null when none matches."""
        hits = []
        for chunk in self._chunks():
            expr = None
            for order, needle, _, _ in chunk:
                cond = text.contains(F.lit(needle))
                expr = F.when(cond, F.lit(order)) if expr is None else expr.when(cond, F.lit(order))
            hits.append(expr)
        if not hits:
            return F.lit(None).cast("int")
        return F.coalesce(*hits) if len(hits) > 1 else hits[0]

    def label_of(self, rule_order: Column, field: str) -> Column:
        """The subsystem or system of a rule_order, from the compiled rule list."""
        index = {"subsystem": 2, "system": 3}[field]
        mapping = F.create_map(
            *[x for r in self.rules for x in (F.lit(r[0]), F.lit(r[index]).cast("string"))]
        ) if self.rules else F.create_map().cast("map<int,string>")
        return F.element_at(mapping, rule_order) if self.rules else F.lit(None).cast("string")

    def matches(self, text: Column) -> list[Column]:
        """One boolean per rule: does the rule occur in ``text``."""
        return [F.coalesce(text.contains(F.lit(needle)), F.lit(False)) for _, needle, _, _ in self.rules]

    def on_normalized(self, description: Column | str, build) -> Column:
        """Evaluate ``build(text)`` with the normalised description computed once per row."""
        return F.transform(F.array(normalize_text(description)), build)[0]

    def rule_order_of(self, description: Column | str = "job_description") -> Column:
        """rule_order of the first rule matching the description; null when none matches."""
        return self.on_normalized(description, self.first_rule_order)


def with_normalized_text(df: DataFrame, description: str = "job_description", name: str = "_text") -> DataFrame:
    """Add the normalised description once per row, so every rule tests the same value.

    Keeping it a separate projection stops the optimizer from copying the
    regular expression into each rule's test.
    """
    return df.withColumn(name, normalize_text(description))


def apply_keyword_rules(df: DataFrame, rules: KeywordRules, description: str = "job_description") -> DataFrame:
    """Add rule_order, subsystem and system from the first matching keyword rule."""
    if not rules.compiled:
        texts = df.withColumn("_text", normalize_text(description))
        found = first_matches(texts.select(F.col("_text").alias("text")), rules.table)
        labels = found.join(rules.table.drop("needle"), "rule_order").withColumnRenamed("text", "_text")
        return texts.join(labels, "_text", "left").select(*df.columns, "rule_order", "subsystem", "system")
    labelled = df.withColumn("rule_order", rules.rule_order_of(description))
    return labelled.withColumns(
        {
            "subsystem": rules.label_of(F.col("rule_order"), "subsystem"),
            "system": rules.label_of(F.col("rule_order"), "system"),
        }
    )


def keyword_classify(work_orders: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Label every distinct work-order version by the first matching keyword rule."""
    rules = KeywordRules(keyword_rules)
    versions = distinct_versions(work_orders.select(ORDER_KEY, VERSION_TS, "job_description"))
    return apply_keyword_rules(versions, rules).select(ORDER_KEY, VERSION_TS, "subsystem", "system", "rule_order")


def lookup_join(df: DataFrame, subsystem_lookup: DataFrame) -> DataFrame:
    """Left join on job_code compared exactly, a null code matching a null code.

    Every matching lookup row gives one output row, so a code listed k times
    multiplies its orders k times; an order without a match keeps one row.
    The lookup is broadcast only when its row count is within a checked bound.
    """
    lookup = subsystem_lookup.select(
        F.col("job_code").alias("_lookup_code"), F.col("subsystem"), F.col("system")
    )
    lookup = bounded_broadcast(lookup)
    return df.join(lookup, df["job_code"].eqNullSafe(lookup["_lookup_code"]), "left").drop("_lookup_code")


def lookup_classify(work_orders: DataFrame, subsystem_lookup: DataFrame) -> DataFrame:
    versions = distinct_versions(work_orders.select(ORDER_KEY, VERSION_TS, "job_code"))
    return lookup_join(versions, subsystem_lookup).select(ORDER_KEY, VERSION_TS, "job_code", "subsystem", "system")


def choose_labels(
    df: DataFrame, keyword_rules: DataFrame, subsystem_lookup: DataFrame, also: dict[str, Column] | None = None
) -> tuple[DataFrame, dict]:
    """Label ``df`` by keyword rules, or by job-code lookup when the rules label no row.

    The choice is made once for the whole table by one aggregation over the
    keyword labels; ``also`` adds further table-wide aggregates to that same
    pass, and their values are returned beside the labelled table. Adds
    subsystem, system and label_source; fails when neither source labels any row.
    """
    rules = KeywordRules(keyword_rules)
    by_keyword = apply_keyword_rules(df, rules).drop("rule_order")
    aggs = [F.bool_or(F.col("subsystem").isNotNull()).alias("_any_label")]
    aggs += [c.alias(name) for name, c in (also or {}).items()]
    facts = by_keyword.agg(*aggs).first().asDict()
    if facts.pop("_any_label"):
        return by_keyword.withColumn("label_source", F.lit("keyword")), facts
    by_lookup = lookup_join(df, subsystem_lookup)
    if by_lookup.where(F.col("subsystem").isNotNull()).isEmpty():
        raise ValueError("no work order got a subsystem from keyword rules or the job-code lookup")
    return by_lookup.withColumn("label_source", F.lit("lookup")), facts


def label_subsystems(work_orders: DataFrame, keyword_rules: DataFrame, subsystem_lookup: DataFrame) -> DataFrame:
    versions = distinct_versions(work_orders.select(ORDER_KEY, VERSION_TS, "job_description", "job_code"))
    labelled, _ = choose_labels(versions, keyword_rules, subsystem_lookup)
    return labelled.select(ORDER_KEY, VERSION_TS, "subsystem", F.col("label_source").alias("source"))


def keyword_rule_coverage(work_orders: DataFrame, keyword_rules: DataFrame) -> DataFrame:
    """Per rule: current orders it matches, orders it labels, and whether it is shadowed.

    Each order yields the orders of the rules it matches (usually one or two,
    compacted before exploding) and whether each is its first match; a
    partial aggregation per task reduces those to one row per rule before the
    shuffle, so the exchange carries at most rules x tasks rows.
    """
    rules = KeywordRules(keyword_rules)
    current = with_normalized_text(current_versions(work_orders, ["job_description"]))
    text = F.col("_text")
    hits = F.array_compact(
        F.array(*[F.when(text.contains(F.lit(needle)), F.lit(order)) for order, needle, _, _ in rules.rules] or [F.lit(None).cast("int")])
    )
    pairs = current.select(rules.first_rule_order(text).alias("_first"), F.explode(hits).alias("rule_order"))
    counts = pairs.groupBy("rule_order").agg(
        F.count("*").alias("matches"), F.count_if(F.col("rule_order") == F.col("_first")).alias("wins")
    )
    out = keyword_rules.select("rule_order", "keyword", "subsystem").join(counts, "rule_order", "left")
    return out.select(
        "rule_order",
        "keyword",
        "subsystem",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins"),
    ).withColumn("shadowed", (F.col("matches") > 0) & (F.col("wins") == 0))


def unmatched_descriptions(work_orders: DataFrame, keyword_rules: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent normalised descriptions that no rule matches.

    Grouping is partial per task before the shuffle; the ranking keeps a
    bounded top-k per partition and merges those, never sorting all groups.
    """
    rules = KeywordRules(keyword_rules)
    current = current_versions(work_orders, ["job_description", *RAW_COSTS])
    probe = rules.on_normalized(
        "job_description", lambda t: F.struct(t.alias("description"), rules.first_rule_order(t).alias("rule"))
    )
    unmatched = (
        current.where(F.col("job_description").isNotNull())
        .select(probe.alias("_p"), _raw_total().alias("_total"))
        .select(F.col("_p.description").alias("description"), F.col("_p.rule").alias("_rule"), "_total")
        .where(F.col("_rule").isNull())
    )
    groups = unmatched.groupBy("description").agg(F.count("*").alias("orders"), F.sum("_total").alias("total_cost"))
    ranked = groups.orderBy(F.desc("orders"), F.asc("description")).limit(top)
    return ranked.select(
        F.row_number().over(Window.orderBy(F.desc("orders"), F.asc("description"))).alias("rank"),
        "description",
        "orders",
        "total_cost",
    )


def _raw_total():
    labour, part, other = (zero_if_missing(c) for c in RAW_COSTS)
    return labour + part + other


def lookup_conflicts(subsystem_lookup: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Job codes listed two or more times in the lookup, with how many orders use them."""
    codes = (
        subsystem_lookup.where(F.col("job_code").isNotNull())
        .groupBy("job_code")
        .agg(
            F.count("*").alias("rows"),
            F.array_sort(F.collect_set("subsystem")).alias("subsystems"),
        )
        .where(F.col("rows") >= 2)
        .withColumn("conflicting", F.size("subsystems") >= 2)
    )
    used = (
        work_orders.select(ORDER_KEY, "job_code")
        .join(bounded_broadcast(codes.select("job_code")), "job_code", "left_semi")
        .groupBy("job_code")
        .agg(F.count_distinct(ORDER_KEY).alias("orders_affected"))
    )
    return codes.join(used, "job_code", "left").select(
        "job_code", "rows", "subsystems", "conflicting", F.coalesce("orders_affected", F.lit(0)).cast("bigint").alias("orders_affected")
    )


def label_agreement(work_orders: DataFrame, keyword_rules: DataFrame, subsystem_lookup: DataFrame) -> DataFrame:
    """Cross-tabulate keyword labels against job-code lookup labels on current orders.

    The lookup is first reduced to one subsystem per code (the smallest by code
    point), so the join cannot multiply orders.
    """
    rules = KeywordRules(keyword_rules)
    current = current_versions(work_orders, ["job_description", "job_code"])
    labelled = apply_keyword_rules(current, rules).select("job_code", F.col("subsystem").alias("keyword_subsystem"))
    per_code = (
        subsystem_lookup.where(F.col("job_code").isNotNull())
        .groupBy("job_code")
        .agg(F.min("subsystem").alias("lookup_subsystem"))
    )
    joined = labelled.join(bounded_broadcast(per_code), "job_code", "left")
    return (
        joined.groupBy("keyword_subsystem", "lookup_subsystem")
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "agree",
            F.coalesce(F.col("keyword_subsystem") == F.col("lookup_subsystem"), F.lit(False)),
        )
    )


def slug_collisions(*name_sources: DataFrame) -> DataFrame:
    """Public ids shared by two or more distinct subsystem names, and the name a request resolves to."""
    names = None
    for src in name_sources:
        part = src.select("subsystem").where(F.col("subsystem").isNotNull())
        names = part if names is None else names.unionByName(part)
    names = names.distinct().withColumn("slug", subsystem_slug("subsystem"))
    return (
        names.groupBy("slug")
        .agg(F.array_sort(F.collect_list("subsystem")).alias("names"))
        .where(F.size("names") >= 2)
        .withColumn("chosen", F.element_at("names", -1))
    )
