"""Food-category labelling of silver purchases and the rule-maintenance reports.

Labels come from :mod:`tillroll.operators.categorize`.  Reports that only
need per-description facts (which keywords hit) first collapse the lines to
one row per distinct description with map-side partial counts, test the
keywords once per description, and only then sum; a description that is a
large share of all lines costs one test.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.categorize import (
    LOWERED,
    RuleSet,
    with_lowered,
    any_keyword_hits,
    categorize,
    keyword_hits,
    label_struct,
    load_rules,
)
from tillroll.operators.containment import texts_with_terms
from tillroll.plans.common import load
from tillroll.session import new_work_dir, shared_root
from tillroll.schemas import NON_FOOD

# Cross-check SQL: every silver row with its label (smallest hit priority wins).
LABELLED_SILVER_CTE = """
rules AS (SELECT DISTINCT priority, label, is_food, keyword FROM category_rules),
descs AS (SELECT DISTINCT DS_ITEM FROM silver_purchases WHERE DS_ITEM IS NOT NULL),
best AS (
  SELECT d.DS_ITEM, arg_min(r.label, r.priority) AS label, arg_min(r.is_food, r.priority) AS is_food,
         min(r.priority) AS priority
  FROM descs d JOIN rules r ON contains(lower(d.DS_ITEM), r.keyword)
  GROUP BY d.DS_ITEM
),
labelled AS (
  SELECT s.*, coalesce(b.is_food, 'No') AS IS_FOOD, coalesce(b.label, 'Non-food') AS FOOD_TYPE,
         b.priority AS rule_priority
  FROM silver_purchases s LEFT JOIN best b ON s.DS_ITEM = b.DS_ITEM
)
"""


def _silver_and_rules(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, RuleSet]:
    return load(spark, tables_dir, "silver_purchases"), load_rules(load(spark, tables_dir, "category_rules"))


def categorize_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver purchase with IS_FOOD and FOOD_TYPE appended."""
    return categorize(load(spark, tables_dir, "silver_purchases"), load(spark, tables_dir, "category_rules"))


CATEGORIZE_ITEMS_SQL = f"""
WITH {LABELLED_SILVER_CTE}
SELECT CD_ITEM, DS_ITEM, QTDE, UN, VL_UNIT, VL_TOTAL, STORE, PURCHASED_AT, IS_FOOD, FOOD_TYPE
FROM labelled
"""


def category_totals(labelled: DataFrame) -> DataFrame:
    """Lines and spend per food category of a labelled table."""
    return labelled.groupBy("FOOD_TYPE", "IS_FOOD").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("VL_TOTAL").alias("total_value")
    ).select("FOOD_TYPE", "IS_FOOD", "line_count", "total_value")


def labelled_totals(silver: DataFrame, rules: RuleSet, keys: dict | None = None) -> DataFrame:
    """Lines and spend per (keys, FOOD_TYPE, IS_FOOD), labelling each description once.

    Lines are first summed per (keys, description) with map-side partial
    aggregation; only those rows are labelled, and their counts and sums are
    added up per label.  ``keys`` maps output names to column expressions.
    """
    keys = keys or {}
    per_desc = silver.groupBy(*[c.alias(n) for n, c in keys.items()], "DS_ITEM").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("VL_TOTAL").alias("_v")
    )
    # The input is already one row per description and key: label it inline
    # rather than deriving (and recomputing) a separate lookup table.
    labelled = categorize(per_desc, rules)
    return labelled.groupBy(*keys.keys(), "FOOD_TYPE", "IS_FOOD").agg(
        F.sum("_n").cast("bigint").alias("line_count"), F.sum("_v").alias("total_value")
    )


def category_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver lines and spend per food category: the headline gold measure."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return labelled_totals(silver, rules).select("FOOD_TYPE", "IS_FOOD", "line_count", "total_value")


CATEGORY_LINE_COUNTS_SQL = f"""
WITH {LABELLED_SILVER_CTE}
SELECT FOOD_TYPE, IS_FOOD, count(*) AS line_count, sum(VL_TOTAL) AS total_value
FROM labelled GROUP BY 1, 2
"""


def non_food_reasons(silver: DataFrame, rules: RuleSet) -> DataFrame:
    """Non-food lines split into NULL description, vetoed, and no hit (three rows)."""
    lc = F.col(LOWERED)
    reason = (
        F.when(F.col("DS_ITEM").isNull(), F.lit("null_description"))
        .when(any_keyword_hits("DS_ITEM", rules, priority=0, lowered=lc), F.lit("vetoed"))
        .when(~any_keyword_hits("DS_ITEM", rules, lowered=lc), F.lit("no_hit"))
    )
    per_desc = with_lowered(description_counts(silver.select("DS_ITEM", "VL_TOTAL")))
    counted = (
        per_desc.select(reason.alias("reason"), "line_count", "total_value")
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(F.sum("line_count").alias("line_count"), F.sum("total_value").alias("total_value"))
    )
    reasons = silver.sparkSession.createDataFrame(
        [("null_description",), ("vetoed",), ("no_hit",)], "reason string"
    )
    return reasons.join(F.broadcast(counted), "reason", "left").select(
        "reason",
        F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        "total_value",
    )


def non_food_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-food lines split into NULL, vetoed and unmatched descriptions."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return non_food_reasons(silver.select("DS_ITEM", "VL_TOTAL"), rules)


NON_FOOD_BREAKDOWN_SQL = """
WITH rules AS (SELECT DISTINCT priority, keyword FROM category_rules),
r AS (
  SELECT VL_TOTAL,
    CASE WHEN DS_ITEM IS NULL THEN 'null_description'
         WHEN EXISTS (SELECT 1 FROM rules WHERE priority = 0 AND contains(lower(DS_ITEM), keyword)) THEN 'vetoed'
         WHEN NOT EXISTS (SELECT 1 FROM rules WHERE contains(lower(DS_ITEM), keyword)) THEN 'no_hit'
    END AS reason
  FROM silver_purchases
),
k(reason) AS (VALUES ('null_description'), ('vetoed'), ('no_hit'))
SELECT k.reason, count(r.reason) AS line_count, sum(r.VL_TOTAL) AS total_value
FROM k LEFT JOIN r ON k.reason = r.reason GROUP BY k.reason
"""


def description_counts(silver: DataFrame, materialize: bool = True) -> DataFrame:
    """One row per distinct description: lines and spend (partial sums map-side).

    The result is checkpointed to the shared checkpoint folder.  This keeps
    the keyword tests that follow on the distinct descriptions: without the
    barrier Catalyst pushes a filter on a description-derived value below the
    aggregation, onto every purchase line.
    """
    value = F.col("VL_TOTAL") if "VL_TOTAL" in silver.columns else F.lit(None).cast("double")
    counts = silver.groupBy("DS_ITEM").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(value).alias("total_value")
    )
    if not materialize:
        return counts
    shared_root(silver.sparkSession)
    return counts.checkpoint()


def coverage(silver: DataFrame, rules_df: DataFrame, rules: RuleSet) -> DataFrame:
    """Per distinct (priority, keyword): lines it hits and lines it decides."""
    per_desc = with_lowered(description_counts(silver.select("DS_ITEM")).where(F.col("DS_ITEM").isNotNull()))
    hits = per_desc.select("line_count", keyword_hits("DS_ITEM", rules, F.col(LOWERED)).alias("hits"))
    hits = hits.select(
        "line_count",
        F.array_min(F.transform("hits", lambda h: h["priority"])).alias("_best"),
        F.explode("hits").alias("h"),
    )
    stats = hits.groupBy(F.col("h.priority").alias("priority"), F.col("h.keyword").alias("keyword")).agg(
        F.sum("line_count").alias("hit_lines"),
        F.sum(F.when(F.col("h.priority") == F.col("_best"), F.col("line_count")).otherwise(0)).alias("deciding_lines"),
    )
    keywords = rules_df.select("priority", "keyword", "label").dropDuplicates(["priority", "keyword"])
    return keywords.join(stats, ["priority", "keyword"], "left").select(
        "priority",
        "keyword",
        "label",
        F.coalesce("hit_lines", F.lit(0)).cast("bigint").alias("hit_lines"),
        F.coalesce("deciding_lines", F.lit(0)).cast("bigint").alias("deciding_lines"),
    )


def keyword_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every rule keyword, the lines it hits and the lines where it decides."""
    silver = load(spark, tables_dir, "silver_purchases")
    rules_df = load(spark, tables_dir, "category_rules")
    return coverage(silver, rules_df, load_rules(rules_df))


KEYWORD_COVERAGE_SQL = """
WITH rules AS (SELECT priority, keyword, min(label) AS label FROM category_rules GROUP BY 1, 2),
h AS (
  SELECT s.DS_ITEM, r.priority, r.keyword FROM silver_purchases s JOIN rules r
  ON s.DS_ITEM IS NOT NULL AND contains(lower(s.DS_ITEM), r.keyword)
),
best AS (SELECT DS_ITEM, min(priority) AS p FROM (SELECT DISTINCT DS_ITEM, priority FROM h) GROUP BY 1),
lines AS (SELECT DS_ITEM, count(*) AS n FROM silver_purchases WHERE DS_ITEM IS NOT NULL GROUP BY 1),
dh AS (SELECT DISTINCT DS_ITEM, priority, keyword FROM h)
SELECT r.priority, r.keyword, r.label,
       coalesce(sum(l.n), 0)::BIGINT AS hit_lines,
       coalesce(sum(CASE WHEN dh.priority = b.p THEN l.n ELSE 0 END), 0)::BIGINT AS deciding_lines
FROM rules r
LEFT JOIN dh ON dh.priority = r.priority AND dh.keyword = r.keyword
LEFT JOIN lines l ON l.DS_ITEM = dh.DS_ITEM
LEFT JOIN best b ON b.DS_ITEM = dh.DS_ITEM
GROUP BY 1, 2, 3
"""


def multi_label(silver: DataFrame, rules: RuleSet) -> DataFrame:
    """Descriptions hit by keywords of two or more priorities, with all hit labels."""
    per_desc = description_counts(silver.select("DS_ITEM").where(F.col("DS_ITEM").isNotNull()))
    hits = with_lowered(per_desc.select("DS_ITEM", "line_count")).withColumn("hits", keyword_hits("DS_ITEM", rules, F.col(LOWERED)))
    by_priority = F.array_sort(
        F.array_distinct(F.transform("hits", lambda h: F.struct(h["priority"].alias("p"), h["label"].alias("l"))))
    )
    return (
        hits.withColumn("_ph", by_priority)
        .where(F.size(F.array_distinct(F.transform("_ph", lambda x: x["p"]))) >= 2)
        .select(
            "DS_ITEM",
            F.array_distinct(F.transform("_ph", lambda x: x["l"])).alias("hit_labels"),
            F.col("_ph")[0]["l"].alias("winning_label"),
            "line_count",
        )
    )


def multi_label_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptions hit by keywords of several categories, with every label and the winner."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return multi_label(silver.select("DS_ITEM"), rules)


MULTI_LABEL_DESCRIPTIONS_SQL = """
WITH rules AS (SELECT DISTINCT priority, label, keyword FROM category_rules),
d AS (SELECT DS_ITEM, count(*) AS line_count FROM silver_purchases WHERE DS_ITEM IS NOT NULL GROUP BY 1),
h AS (SELECT DISTINCT d.DS_ITEM, r.priority, r.label FROM d JOIN rules r ON contains(lower(d.DS_ITEM), r.keyword))
SELECT h.DS_ITEM, list(h.label ORDER BY h.priority) AS hit_labels,
       arg_min(h.label, h.priority) AS winning_label, any_value(d.line_count) AS line_count
FROM h JOIN d USING (DS_ITEM)
GROUP BY h.DS_ITEM HAVING count(DISTINCT h.priority) >= 2
"""


def unmatched_descriptions(silver: DataFrame, rules: RuleSet) -> DataFrame:
    """Distinct non-NULL descriptions that no keyword hits, with lines and spend."""
    per_desc = with_lowered(description_counts(silver.select("DS_ITEM", "VL_TOTAL")).where(F.col("DS_ITEM").isNotNull()))
    return per_desc.where(~any_keyword_hits("DS_ITEM", rules, lowered=F.col(LOWERED))).select(
        "DS_ITEM", "line_count", "total_value"
    )


def unmatched_description_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review queue of descriptions no keyword hits, with how often and how much they sell."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return unmatched_descriptions(silver, rules)


UNMATCHED_DESCRIPTION_QUEUE_SQL = """
SELECT DS_ITEM, count(*) AS line_count, sum(VL_TOTAL) AS total_value
FROM silver_purchases s
WHERE DS_ITEM IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_rules r WHERE contains(lower(s.DS_ITEM), r.keyword))
GROUP BY DS_ITEM
"""


def unmatched_tokens(silver: DataFrame, rules: RuleSet) -> DataFrame:
    """Word counts over unmatched descriptions: lines containing each, and occurrences."""
    counted = description_counts(silver.select("DS_ITEM").where(F.col("DS_ITEM").isNotNull()))
    per_desc = with_lowered(counted.select("DS_ITEM", F.col("line_count").alias("n"))).where(~any_keyword_hits("DS_ITEM", rules, lowered=F.col(LOWERED)))
    tokens = per_desc.select(
        "n", F.explode(F.split(F.lower("DS_ITEM"), r"\s+")).alias("token")
    ).where(F.col("token") != "")
    occurrences = tokens.groupBy("token").agg(F.sum("n").alias("occurrences"))
    lines = (
        per_desc.select("n", F.explode(F.array_distinct(F.split(F.lower("DS_ITEM"), r"\s+"))).alias("token"))
        .where(F.col("token") != "")
        .groupBy("token")
        .agg(F.sum("n").alias("line_count"))
    )
    return lines.join(occurrences, "token").select(
        "token", F.col("line_count").cast("bigint"), F.col("occurrences").cast("bigint")
    )


def unmatched_token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word frequencies of unmatched descriptions, to help choose new keywords."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return unmatched_tokens(silver.select("DS_ITEM"), rules)


UNMATCHED_TOKEN_FREQUENCY_SQL = r"""
WITH u AS (
  SELECT DS_ITEM, count(*) AS n FROM silver_purchases s
  WHERE DS_ITEM IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM category_rules r WHERE contains(lower(s.DS_ITEM), r.keyword))
  GROUP BY DS_ITEM
),
t AS (SELECT DS_ITEM, n, unnest(regexp_split_to_array(lower(DS_ITEM), '\s+')) AS token FROM u)
SELECT token, sum(n) FILTER (WHERE first_in_desc)::BIGINT AS line_count, sum(n)::BIGINT AS occurrences
FROM (SELECT *, row_number() OVER (PARTITION BY DS_ITEM, token) = 1 AS first_in_desc FROM t WHERE token <> '')
GROUP BY token
"""


def unmatched_log(labelled: DataFrame) -> DataFrame:
    """DESCRIPTION of every Non-food line (NULL, vetoed or no hit), duplicates kept."""
    return labelled.where(F.col("FOOD_TYPE") == F.lit(NON_FOOD)).select(F.col("DS_ITEM").alias("DESCRIPTION"))


def unmatched_item_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the log of purchase descriptions that got no food category, for human review, and read it back."""
    silver, rules = load(spark, tables_dir, "silver_purchases"), load(spark, tables_dir, "category_rules")
    path = f"{new_work_dir(spark, 'unmatched_log')}/descriptions"
    unmatched_log(categorize(silver.select("DS_ITEM"), rules)).write.parquet(path)
    return spark.read.parquet(path)


UNMATCHED_ITEM_LOG_SQL = f"""
WITH {LABELLED_SILVER_CTE}
SELECT DS_ITEM AS DESCRIPTION FROM labelled WHERE FOOD_TYPE = 'Non-food'
"""


def food_share_by_month(silver: DataFrame, rules: RuleSet) -> DataFrame:
    """Monthly food and non-food spend and the food share of it."""
    base = silver.where(F.col("PURCHASED_AT").isNotNull() & F.col("VL_TOTAL").isNotNull())
    per_label = labelled_totals(base, rules, {"month": F.date_format("PURCHASED_AT", "yyyy-MM")})
    agg = per_label.groupBy("month").agg(
        F.sum(F.when(F.col("IS_FOOD") == "Yes", F.col("total_value")).otherwise(0.0)).alias("food_value"),
        F.sum(F.when(F.col("IS_FOOD") == "No", F.col("total_value")).otherwise(0.0)).alias("non_food_value"),
    )
    total = F.col("food_value") + F.col("non_food_value")
    return agg.withColumn("food_share", F.when(total != 0, F.col("food_value") / total))


def food_spend_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend on food and non-food purchases and the food share."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return food_share_by_month(silver.select("DS_ITEM", "VL_TOTAL", "PURCHASED_AT"), rules)


FOOD_SPEND_SHARE_BY_MONTH_SQL = f"""
WITH {LABELLED_SILVER_CTE},
m AS (
  SELECT strftime(PURCHASED_AT, '%Y-%m') AS month,
         coalesce(sum(VL_TOTAL) FILTER (WHERE IS_FOOD = 'Yes'), 0) AS food_value,
         coalesce(sum(VL_TOTAL) FILTER (WHERE IS_FOOD = 'No'), 0) AS non_food_value
  FROM labelled WHERE PURCHASED_AT IS NOT NULL AND VL_TOTAL IS NOT NULL GROUP BY 1
)
SELECT month, food_value, non_food_value,
       CASE WHEN food_value + non_food_value <> 0 THEN food_value / (food_value + non_food_value) END AS food_share
FROM m
"""


def store_category_month(silver: DataFrame, rules: RuleSet) -> DataFrame:
    """Lines and spend per (store, month, food category)."""
    base = silver.where(F.col("STORE").isNotNull() & F.col("PURCHASED_AT").isNotNull())
    totals = labelled_totals(
        base, rules, {"STORE": F.col("STORE"), "month": F.date_format("PURCHASED_AT", "yyyy-MM")}
    )
    return totals.select("STORE", "month", "FOOD_TYPE", "line_count", "total_value")


GOLD_STORE_CATEGORY_MONTH_SQL = f"""
WITH {LABELLED_SILVER_CTE}
SELECT STORE, strftime(PURCHASED_AT, '%Y-%m') AS month, FOOD_TYPE, count(*) AS line_count,
       sum(VL_TOTAL) AS total_value
FROM labelled WHERE STORE IS NOT NULL AND PURCHASED_AT IS NOT NULL GROUP BY 1, 2, 3
"""


def price_index(silver: DataFrame, rules: RuleSet) -> DataFrame:
    """Chained monthly price index per food category, from codes sold in both of two neighbouring months.

    Each month multiplies the index by the geometric mean of its codes' price
    changes, so dearer products moving into a category do not count as
    inflation.  Lines are summed per code, description and month before they
    are labelled.
    """
    priced = silver.where(
        F.col("CD_ITEM").isNotNull() & F.col("PURCHASED_AT").isNotNull() & (F.col("VL_UNIT") > 0) & (F.col("VL_UNIT") < float("inf"))
    )
    sums = priced.groupBy("CD_ITEM", "DS_ITEM", F.date_format("PURCHASED_AT", "yyyy-MM").alias("month")).agg(
        F.sum("VL_UNIT").alias("s"), F.count(F.lit(1)).alias("n")
    )
    shared_root(silver.sparkSession)
    prices = categorize(sums, rules).groupBy("FOOD_TYPE", "month", "CD_ITEM").agg((F.sum("s") / F.sum("n")).alias("price")).checkpoint()
    by_month = Window.partitionBy("FOOD_TYPE").orderBy("month")
    months = prices.select("FOOD_TYPE", "month").distinct().withColumn("next_month", F.lead("month").over(by_month))
    earlier = prices.withColumnRenamed("price", "earlier_price").join(months, ["FOOD_TYPE", "month"]).select(
        "FOOD_TYPE", F.col("next_month").alias("month"), "CD_ITEM", "earlier_price"
    )
    changes = prices.join(earlier, ["FOOD_TYPE", "month", "CD_ITEM"], "left").groupBy("FOOD_TYPE", "month").agg(
        F.count("earlier_price").alias("matched_codes"), F.avg(F.log(F.col("price") / F.col("earlier_price"))).alias("change")
    )
    index = 100 * F.exp(F.sum(F.coalesce("change", F.lit(0.0))).over(by_month))
    return changes.select("FOOD_TYPE", "month", "matched_codes", index.alias("price_index"))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much dearer each food category has become since its first month (100)."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return price_index(silver, rules)


CATEGORY_PRICE_INDEX_SQL = f"""
WITH {LABELLED_SILVER_CTE},
p AS (
  SELECT FOOD_TYPE, CD_ITEM, strftime(PURCHASED_AT, '%Y-%m') AS month, avg(VL_UNIT) AS price FROM labelled
  WHERE CD_ITEM IS NOT NULL AND PURCHASED_AT IS NOT NULL AND VL_UNIT > 0 AND isfinite(VL_UNIT) GROUP BY 1, 2, 3
),
m AS (
  SELECT FOOD_TYPE, month, lag(month) OVER (PARTITION BY FOOD_TYPE ORDER BY month) AS earlier
  FROM (SELECT DISTINCT FOOD_TYPE, month FROM p)
),
s AS (
  SELECT m.FOOD_TYPE, m.month, count(b.price) AS matched_codes, avg(ln(a.price / b.price)) AS change
  FROM m JOIN p a ON a.FOOD_TYPE = m.FOOD_TYPE AND a.month = m.month
  LEFT JOIN p b ON b.FOOD_TYPE = m.FOOD_TYPE AND b.month = m.earlier AND b.CD_ITEM = a.CD_ITEM
  GROUP BY 1, 2
)
SELECT FOOD_TYPE, month, matched_codes,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY FOOD_TYPE ORDER BY month)) AS price_index
FROM s
"""


def reviewed_labels(reviews: DataFrame, rules: RuleSet) -> DataFrame:
    """Usable reviews: non-NULL description and a food type naming a rule label.

    The label is matched trimmed and ignoring case, then spelled as in the
    rules.  The label list is tiny and inlined as a constant map.
    """
    labels = rules.labels()
    mapping = F.create_map(*[x for lab in labels for x in (F.lit(lab.lower()), F.lit(lab))]) if labels else None
    key = F.lower(F.regexp_replace("food_type", r"^\s+|\s+$", ""))
    label = mapping[key] if mapping is not None else F.lit(None).cast("string")
    return reviews.where(F.col("description").isNotNull()).withColumn("review_label", label).where(
        F.col("review_label").isNotNull()
    )


def rule_agreement(reviews: DataFrame, rules: RuleSet) -> DataFrame:
    """Confusion table of rule labels against reviewer labels."""
    usable = reviewed_labels(reviews, rules)
    labelled = usable.withColumn("_l", label_struct("description", rules))
    return labelled.groupBy(F.col("_l.FOOD_TYPE").alias("rule_label"), "review_label").agg(
        F.count(F.lit(1)).alias("reviews")
    )


def review_rule_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewer food-type labels against the keyword rules' labels, as a confusion table."""
    reviews = load(spark, tables_dir, "item_reviews")
    rules = load_rules(load(spark, tables_dir, "category_rules"))
    return rule_agreement(reviews, rules)


# Usable reviews with their label as spelled in the rules (cross-check SQL).
USABLE_REVIEWS_CTE = """
labels AS (SELECT DISTINCT label FROM category_rules),
usable AS (
  SELECT r.*, l.label AS review_label FROM item_reviews r
  JOIN labels l ON lower(trim(r.food_type)) = lower(l.label)
  WHERE r.description IS NOT NULL
)
"""

REVIEW_RULE_AGREEMENT_SQL = f"""
WITH {USABLE_REVIEWS_CTE},
rules AS (SELECT DISTINCT priority, label, keyword FROM category_rules),
best AS (
  SELECT u.review_id, arg_min(r.label, r.priority) AS label
  FROM usable u JOIN rules r ON contains(lower(u.description), r.keyword) GROUP BY u.review_id
)
SELECT coalesce(b.label, 'Non-food') AS rule_label, u.review_label, count(*) AS reviews
FROM usable u LEFT JOIN best b USING (review_id) GROUP BY 1, 2
"""


def keyword_suggestions(
    reviews: DataFrame, rules_df: DataFrame, rules: RuleSet, min_support: int = 20, min_purity: float = 0.9
) -> DataFrame:
    """Tokens reviewers almost always put in one category and no rule holds yet."""
    usable = reviewed_labels(reviews, rules)
    tokens = usable.select(
        "review_id",
        "review_label",
        F.explode(F.array_distinct(F.split(F.lower("description"), r"\s+"))).alias("token"),
    ).where(F.col("token") != "")
    per_label = tokens.groupBy("token", "review_label").agg(F.count(F.lit(1)).alias("n"))
    per_token = per_label.groupBy("token").agg(
        F.sum("n").alias("support"),
        F.max_by("review_label", "n").alias("label"),
        F.max("n").alias("top"),
    )
    keywords = rules_df.select(F.col("keyword").alias("token")).distinct()
    return (
        per_token.withColumn("purity", F.col("top") / F.col("support"))
        .where((F.col("support") >= min_support) & (F.col("purity") >= min_purity))
        .join(keywords, "token", "left_anti")
        .select("token", "label", F.col("support").cast("bigint"), "purity")
    )


def keyword_suggestions_from_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate new rule keywords: words reviewers almost always label one way."""
    reviews = load(spark, tables_dir, "item_reviews")
    rules_df = load(spark, tables_dir, "category_rules")
    return keyword_suggestions(reviews, rules_df, load_rules(rules_df))


KEYWORD_SUGGESTIONS_FROM_REVIEWS_SQL = rf"""
WITH {USABLE_REVIEWS_CTE},
t AS (
  SELECT DISTINCT review_id, review_label, unnest(regexp_split_to_array(lower(description), '\s+')) AS token
  FROM usable
),
pl AS (SELECT token, review_label, count(*) AS n FROM t WHERE token <> '' GROUP BY 1, 2),
pt AS (SELECT token, sum(n) AS support, max(n) AS top, arg_max(review_label, n) AS label FROM pl GROUP BY 1)
SELECT token, label, support::BIGINT AS support, top / support AS purity FROM pt
WHERE support >= 20 AND top / support >= 0.9
  AND token NOT IN (SELECT keyword FROM category_rules)
"""


def suggestion_impact(silver: DataFrame, suggestions: DataFrame, rules: DataFrame) -> DataFrame:
    """Per suggested keyword and present category: the lines that would change category if the keyword alone joined the rules.

    ``suggestions`` holds ``(token, label)``; a keyword takes the smallest
    priority that its label has among the rules.  All keywords are tried at
    once: each distinct description is labelled once as things stand, and
    moves to every suggested keyword in it that would win over that label.
    """
    per_desc = description_counts(silver.select("DS_ITEM", "VL_TOTAL")).where(F.col("DS_ITEM").isNotNull())
    labelled = categorize(per_desc, rules, keep_priority=True).withColumn("text", F.lower("DS_ITEM"))
    priorities = rules.groupBy("label").agg(F.min("priority").alias("new_priority"))
    tried = suggestions.select(F.col("token").alias("term"), "label").join(priorities, "label")
    hits = texts_with_terms(labelled, tried, F.contains("text", "term")).join(tried, "term")
    moves = labelled.join(hits, "text").where(
        (F.col("rule_priority").isNull() | (F.col("new_priority") < F.col("rule_priority"))) & (F.col("label") != F.col("FOOD_TYPE"))
    )
    return moves.groupBy(F.col("term").alias("keyword"), F.col("FOOD_TYPE").alias("old_food_type"), F.col("label").alias("new_food_type")).agg(
        F.sum("line_count").alias("line_count"), F.count(F.lit(1)).alias("descriptions"), F.sum("total_value").alias("total_value")
    )


def keyword_suggestion_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each keyword suggested from reviews would change in silver, before anyone accepts it."""
    rules = load(spark, tables_dir, "category_rules")
    return suggestion_impact(load(spark, tables_dir, "silver_purchases"), keyword_suggestions_from_reviews(spark, tables_dir), rules)


# Cross-check SQL: labels every description again for each suggested keyword.
KEYWORD_SUGGESTION_IMPACT_SQL = rf"""
WITH suggested AS ({KEYWORD_SUGGESTIONS_FROM_REVIEWS_SQL}),
rules AS (SELECT DISTINCT priority, label, keyword FROM category_rules),
d AS (
  SELECT DS_ITEM, count(*) AS n, sum(VL_TOTAL) AS v FROM silver_purchases WHERE DS_ITEM IS NOT NULL GROUP BY 1
),
tried AS (
  SELECT s.token, s.label AS new_label, r.priority, r.label, r.keyword FROM suggested s, rules r
  UNION ALL
  SELECT s.token, s.label, (SELECT min(priority) FROM rules r WHERE r.label = s.label), s.label, s.token FROM suggested s
),
before AS (
  SELECT d.DS_ITEM, coalesce(arg_min(r.label, r.priority), 'Non-food') AS label
  FROM d LEFT JOIN rules r ON contains(lower(d.DS_ITEM), r.keyword) GROUP BY 1
),
after AS (
  SELECT t.token, t.new_label, d.DS_ITEM, arg_min(t.label, t.priority) AS label
  FROM d JOIN tried t ON contains(lower(d.DS_ITEM), t.keyword) GROUP BY 1, 2, 3
)
SELECT a.token AS keyword, b.label AS old_food_type, a.new_label AS new_food_type,
       sum(d.n)::BIGINT AS line_count, count(*) AS descriptions, sum(d.v) AS total_value
FROM after a JOIN before b USING (DS_ITEM) JOIN d USING (DS_ITEM)
WHERE a.label <> b.label GROUP BY 1, 2, 3
"""


def top_unmatched(silver: DataFrame, rules: RuleSet, report_share: float = 0.001,
                  floor_share: float = 0.0005) -> DataFrame:
    """Unmatched descriptions with at least ``report_share`` of all lines, in one pass with bounded memory.

    Reporting from half way between the two shares keeps every description at
    or above ``report_share`` and none below ``floor_share``, as long as the
    sketch errs by less than half their distance.
    """
    unmatched = F.col("DS_ITEM").isNotNull() & ~any_keyword_hits("DS_ITEM", rules, lowered=F.col(LOWERED))
    flagged = with_lowered(silver).select(F.when(unmatched, F.col("DS_ITEM")).alias("DS_ITEM"))
    most = int(1 / floor_share)
    sketch = flagged.agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(DS_ITEM, {most}, {50 * most})").alias("top")
    )
    cutoff = F.col("n") * (report_share - floor_share / 2)
    return sketch.select("n", F.explode("top").alias("t")).where(F.col("t.item").isNotNull() & (F.col("t.count") >= cutoff)).select(
        F.col("t.item").alias("DS_ITEM"), F.col("t.count").cast("double").alias("estimated_lines")
    )


def approx_top_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent unmatched descriptions, found in one pass with bounded memory."""
    silver, rules = _silver_and_rules(spark, tables_dir)
    return top_unmatched(silver.select("DS_ITEM"), rules)


def shadowed_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule keywords that can never decide because a higher-precedence keyword is inside them."""
    from tillroll.operators.categorize import shadowed

    return shadowed(load(spark, tables_dir, "category_rules"))


SHADOWED_KEYWORDS_SQL = """
WITH r AS (SELECT DISTINCT priority, label, keyword FROM category_rules)
SELECT a.priority, a.keyword, a.label, list_sort(list_distinct(list(b.keyword))) AS blocking_keywords
FROM r a JOIN r b ON b.priority < a.priority AND contains(a.keyword, b.keyword)
GROUP BY 1, 2, 3
"""


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of silver purchase lines, NULLs included (the count every load reports)."""
    return load(spark, tables_dir, "silver_purchases").agg(F.count(F.lit(1)).alias("rows"))


ROW_COUNT_SQL = "SELECT count(*) AS rows FROM silver_purchases"


def filter_non_food(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled silver lines flagged No / Non-food (NULL, vetoed or unmatched), all columns kept."""
    labelled = categorize(load(spark, tables_dir, "silver_purchases"), load(spark, tables_dir, "category_rules"))
    return labelled.where((F.col("IS_FOOD") == "No") & (F.col("FOOD_TYPE") == NON_FOOD))


FILTER_NON_FOOD_SQL = f"""
WITH {LABELLED_SILVER_CTE}
SELECT CD_ITEM, DS_ITEM, QTDE, UN, VL_UNIT, VL_TOTAL, STORE, PURCHASED_AT, IS_FOOD, FOOD_TYPE
FROM labelled WHERE IS_FOOD = 'No' AND FOOD_TYPE = 'Non-food'
"""
