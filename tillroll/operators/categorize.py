"""Keyword categoriser: label descriptions with prioritised keyword rules.

A rule is ``(priority, label, is_food, keyword)``.  A description is
lower-cased (no accent folding, no Unicode normalisation) and tested for each
keyword as a literal substring; the hit with the smallest priority decides.
A NULL description or no hit gives ``('No', 'Non-food')``.

Descriptions repeat heavily, so :func:`categorize` labels each distinct one
once and joins the labels back to the rows.  Which keywords stand in which
descriptions is found through shared three-letter pieces
(:mod:`tillroll.operators.containment`), for any number of rules.

Streams, and reports that already hold one row per description, use
:func:`label_struct` instead: the rule table, read once on the driver behind a
row-count check, becomes one native ``CASE WHEN`` over ``contains`` tests.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.containment import texts_with_terms
from tillroll.schemas import NON_FOOD
from tillroll.session import written

# Largest rule table compiled into an inline expression.
MAX_INLINE_RULES = 2000


@dataclass(frozen=True, order=True)
class Rule:
    priority: int
    label: str
    is_food: str
    keyword: str


@dataclass(frozen=True)
class RuleSet:
    """Distinct rules, ordered by priority then keyword."""

    rules: tuple[Rule, ...]

    @property
    def priorities(self) -> list[int]:
        return sorted({r.priority for r in self.rules})

    def groups(self) -> list[tuple[int, str, str, list[str]]]:
        """(priority, label, is_food, keywords) in precedence order."""
        out: dict[tuple[int, str, str], list[str]] = {}
        for r in self.rules:
            out.setdefault((r.priority, r.label, r.is_food), []).append(r.keyword)
        return [(p, lab, food, kws) for (p, lab, food), kws in sorted(out.items())]

    def labels(self) -> list[str]:
        seen: dict[str, int] = {}
        for r in self.rules:
            seen.setdefault(r.label, r.priority)
            seen[r.label] = min(seen[r.label], r.priority)
        return [lab for lab, _ in sorted(seen.items(), key=lambda kv: (kv[1], kv[0]))]


class RuleTableTooLarge(ValueError):
    """The rule table has more rules than can be compiled inline."""


def load_rules(rules: DataFrame, max_rules: int = MAX_INLINE_RULES) -> RuleSet:
    """Read the distinct rules to the driver, refusing tables above ``max_rules``."""
    distinct = rules.select("priority", "label", "is_food", "keyword").dropDuplicates()
    rows = distinct.limit(max_rules + 1).collect()
    if len(rows) > max_rules:
        raise RuleTableTooLarge(
            f"rule table has more than {max_rules} distinct rules; it is a curated table, so check what was loaded"
        )
    parsed = sorted(
        Rule(int(r["priority"]), r["label"], r["is_food"], r["keyword"]) for r in rows
    )
    return RuleSet(tuple(parsed))


def _lowered(description: Column | str) -> Column:
    c = F.col(description) if isinstance(description, str) else description
    return F.lower(c)


def _any_contains(lowered: Column, keywords: list[str]) -> Column:
    hit = None
    for kw in keywords:
        test = lowered.contains(F.lit(kw))
        hit = test if hit is None else (hit | test)
    return hit if hit is not None else F.lit(False)


LOWERED = "_lc"


def with_lowered(df: DataFrame, description_col: str = "DS_ITEM") -> DataFrame:
    """Add the lower-cased description once, as its own projection.

    Catalyst keeps this projection separate (the value is used by every
    keyword test), so each row is lower-cased once instead of once per test.
    """
    return df.withColumn(LOWERED, F.lower(F.col(description_col)))


def label_struct(description: Column | str, rules: RuleSet, lowered: Column | None = None) -> Column:
    """``struct<IS_FOOD, FOOD_TYPE, priority>`` for a description column.

    ``priority`` is the deciding rule priority, NULL for no hit or NULL input.
    Pass ``lowered`` (see :func:`with_lowered`) to reuse a lower-cased copy.
    """
    desc = F.col(description) if isinstance(description, str) else description
    lc = lowered if lowered is not None else F.lower(desc)
    default = F.struct(
        F.lit("No").alias("IS_FOOD"),
        F.lit(NON_FOOD).alias("FOOD_TYPE"),
        F.lit(None).cast("int").alias("priority"),
    )
    expr = None
    for priority, label, is_food, keywords in rules.groups():
        value = F.struct(
            F.lit(is_food).alias("IS_FOOD"),
            F.lit(label).alias("FOOD_TYPE"),
            F.lit(priority).cast("int").alias("priority"),
        )
        cond = _any_contains(lc, keywords)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if expr is None:
        return default
    return F.when(desc.isNull(), default).otherwise(expr.otherwise(default))


def label_descriptions(descriptions: DataFrame, rules: DataFrame) -> DataFrame:
    """``(description, IS_FOOD, FOOD_TYPE, rule_priority)`` for every distinct description that a rule hits."""
    described = descriptions.select("description", F.lower("description").alias("text"))
    hits = texts_with_terms(described, rules.select(F.col("keyword").alias("term")), F.contains("text", "term"))
    first = F.min(F.struct("priority", "label", "is_food")).alias("rule")
    labels = hits.join(rules.withColumnRenamed("keyword", "term"), "term").groupBy("text").agg(first)
    return described.join(labels, "text").select(
        "description", F.col("rule.is_food").alias("IS_FOOD"), F.col("rule.label").alias("FOOD_TYPE"), F.col("rule.priority").alias("rule_priority")
    )


def categorize(df: DataFrame, rules: RuleSet | DataFrame, description_col: str = "DS_ITEM", keep_priority: bool = False) -> DataFrame:
    """Append ``IS_FOOD`` and ``FOOD_TYPE`` to every row (row count preserved).

    With a rule table, each distinct description is labelled once, at any
    size, and Spark joins the labels back; ``df`` is read twice.  With a
    loaded :class:`RuleSet`, or on a stream, the rows are labelled where they
    are, which suits rows that have been collapsed to one per description.
    """
    kept = ["IS_FOOD", "FOOD_TYPE", *(["rule_priority"] if keep_priority else [])]
    if isinstance(rules, DataFrame) and not df.isStreaming:
        descriptions = written(df.select(F.col(description_col).alias("description")).where("description IS NOT NULL").distinct(), "descriptions")
        labels = written(label_descriptions(descriptions, rules), "labels").withColumnRenamed("description", "_description")
        others = [c for c in df.columns if c not in kept]
        joined = df.select(*others).join(labels, F.col(description_col) == F.col("_description"), "left")
        default = {"IS_FOOD": "No", "FOOD_TYPE": NON_FOOD}
        return joined.select(*others, *(F.coalesce(c, F.lit(default[c])).alias(c) if c in default else F.col(c) for c in kept))
    rs = rules if isinstance(rules, RuleSet) else load_rules(rules)
    labelled = with_lowered(df, description_col).withColumn(
        "_label", label_struct(description_col, rs, F.col(LOWERED))
    )
    cols = [F.col("_label.IS_FOOD").alias("IS_FOOD"), F.col("_label.FOOD_TYPE").alias("FOOD_TYPE")]
    if keep_priority:
        cols.append(F.col("_label.priority").alias("rule_priority"))
    return labelled.select(*df.columns, *cols)


def keyword_hits(description: Column | str, rules: RuleSet, lowered: Column | None = None) -> Column:
    """Array of ``struct<priority, keyword, label>`` of every rule that hits.

    Empty for a NULL description.  Entries follow rule order.  ``lowered``
    reuses a lower-cased copy (see :func:`with_lowered`).
    """
    lowered = lowered if lowered is not None else _lowered(description)
    entries = [
        F.when(
            lowered.contains(F.lit(r.keyword)),
            F.struct(
                F.lit(r.priority).cast("int").alias("priority"),
                F.lit(r.keyword).alias("keyword"),
                F.lit(r.label).alias("label"),
            ),
        )
        for r in rules.rules
    ]
    if not entries:
        return F.array().cast("array<struct<priority:int,keyword:string,label:string>>")
    return F.coalesce(F.array_compact(F.array(*entries)), F.array())


def any_keyword_hits(description: Column | str, rules: RuleSet, priority: int | None = None,
                     lowered: Column | None = None) -> Column:
    """True when some keyword (of ``priority``, if given) hits; NULL text gives False."""
    lowered = lowered if lowered is not None else _lowered(description)
    kws = [r.keyword for r in rules.rules if priority is None or r.priority == priority]
    return F.coalesce(_any_contains(lowered, kws), F.lit(False))


def substrings_of_keyword_lengths(texts: DataFrame, text_col: str, lengths: list[int], out_col: str = "piece") -> DataFrame:
    """Every substring of ``text_col`` whose length is in ``lengths`` (distinct per row).

    Used to turn "keyword is a substring of text" into an equi-join on
    ``piece = keyword``; the number of pieces per text is at most
    len(text) x len(lengths).
    """
    col = F.col(text_col)

    def cutter(n: int):
        return lambda start: F.substring(col, start, F.lit(n))

    pieces = [
        F.when(F.length(col) >= F.lit(n), F.transform(F.sequence(F.lit(1), F.length(col) - F.lit(n) + 1), cutter(n)))
        .otherwise(F.array().cast("array<string>"))
        for n in lengths
    ] or [F.array().cast("array<string>")]
    return texts.where(col.isNotNull()).withColumn(out_col, F.explode(F.array_distinct(F.flatten(F.array(*pieces)))))


def shadowed(rules: DataFrame) -> DataFrame:
    """Keywords containing a keyword of a strictly smaller priority (exact, case-sensitive).

    Output: ``priority, keyword, label, blocking_keywords`` (distinct, sorted).
    The containment test is an equi-join between each keyword's substrings
    (of the lengths keywords have) and the keywords themselves.
    """
    kw = rules.select("priority", "label", "keyword").dropDuplicates(["priority", "keyword"])
    lengths = sorted(r["n"] for r in kw.select(F.length("keyword").alias("n")).distinct().collect())
    pieces = substrings_of_keyword_lengths(kw, "keyword", lengths)
    blockers = kw.select(F.col("keyword").alias("piece"), F.col("priority").alias("blocker_priority"))
    hits = pieces.join(blockers, "piece").where(F.col("blocker_priority") < F.col("priority"))
    return hits.groupBy("priority", "keyword", "label").agg(
        F.array_sort(F.collect_set("piece")).alias("blocking_keywords")
    )
