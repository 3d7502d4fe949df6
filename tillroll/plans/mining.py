"""Market-basket mining, store entity resolution and learned categories.

* :func:`pair_cooccurrence` counts code pairs bought together, after an
  a-priori pass drops every code that cannot reach the minimum support.
* :func:`frequent_itemsets` finds the closed sets of codes bought together.
* :func:`entity_components` finds connected components of the cnpj/name graph
  by iterated min-label propagation with pointer jumping, one aggregation per
  round, checkpointing each round to cut lineage.
* :func:`train_food_type_model` trains a Spark ML text classifier on reviewer
  labels and labels the descriptions the keyword rules cannot place.
"""

from __future__ import annotations

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, StringIndexer, IndexToString
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.categorize import LOWERED, any_keyword_hits, load_rules, with_lowered
from tillroll.operators.components import connected_components
from tillroll.operators.itemsets import closed_itemsets
from tillroll.llm.ranges import numbered_blocks
from tillroll.plans.common import load
from tillroll.plans.labelling import description_counts, reviewed_labels
from tillroll.schemas import NON_FOOD
from tillroll.session import new_work_dir, shared_root, written


def code_sets(receipts: DataFrame) -> DataFrame:
    """Distinct non-NULL item codes of each receipts row (repeats of rows kept)."""
    codes = F.array_distinct(F.filter(F.col("purchase").getField("Código"), lambda c: c.isNotNull()))
    return receipts.select(F.coalesce(codes, F.array().cast("array<string>")).alias("codes"))


def code_pairs(baskets: DataFrame, *keep: str) -> DataFrame:
    """``(*keep, code_a, code_b)`` for all pairs within the sorted array ``codes``; a basket's pairs are never held together."""
    firsts = baskets.select(*keep, "codes", F.posexplode("codes").alias("at", "code_a"))
    return firsts.select(*keep, "code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("code_b"))


def pair_cooccurrence(receipts: DataFrame, min_fraction: float = 0.001, floor: int = 2) -> DataFrame:
    """Unordered code pairs on the same receipt with count >= max(floor, ceil(min_fraction x B)).

    B counts rows with two or more codes.  A pair cannot be more frequent than
    either code, so codes below the threshold are removed from every basket
    before pairs are formed (a-priori pruning); the per-receipt pairs of the
    remaining codes are counted with map-side partial aggregation.
    """
    # Recomputing the sets is cheap: the scan reads only purchase.Código.
    sets = code_sets(receipts).where(F.size("codes") >= 2)
    b = sets.count()
    threshold = max(floor, math.ceil(round(min_fraction * b, 9)))
    frequent = (
        sets.select(F.explode("codes").alias("code"))
        .groupBy("code")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= threshold)
        .select("code")
    )
    # The basket id is fixed before the explode, so all codes of a basket share it.
    numbered = sets.withColumn("rid", F.monotonically_increasing_id())
    pruned_items = numbered.select("rid", F.explode("codes").alias("code"))
    pruned = (
        pruned_items.join(frequent, "code", "left_semi")
        .groupBy("rid")
        .agg(F.array_sort(F.collect_list("code")).alias("codes"))
        .where(F.size("codes") >= 2)
    )
    pairs = code_pairs(pruned)
    counts = (
        pairs.groupBy("code_a", "code_b")
        .agg(F.count(F.lit(1)).alias("receipts"))
        .where(F.col("receipts") >= threshold)
    )
    return counts


def product_pair_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often two product codes are bought on the same receipt, above a minimum support."""
    return pair_cooccurrence(load(spark, tables_dir, "receipts"))


PRODUCT_PAIR_COOCCURRENCE_SQL = """
WITH s AS (
  SELECT row_number() OVER () AS rid,
         list_distinct(list_filter([x."Código" for x in coalesce(purchase, [])], lambda c: c IS NOT NULL)) AS codes
  FROM receipts
), b AS (SELECT * FROM s WHERE len(codes) >= 2),
t AS (SELECT greatest(2, ceil(0.001 * (SELECT count(*) FROM b)))::BIGINT AS th),
c AS (SELECT rid, unnest(codes) AS code FROM b)
SELECT x.code AS code_a, y.code AS code_b, count(*) AS receipts
FROM c x JOIN c y ON x.rid = y.rid AND x.code < y.code
GROUP BY 1, 2 HAVING count(*) >= (SELECT th FROM t)
"""


def frequent_itemsets(spark: SparkSession, tables_dir: str, min_fraction: float = 0.005) -> DataFrame:
    """Code sets bought together on at least 0.5 % of receipts, each as large as its support allows.

    The share is of the receipts rows that hold any code, rounded up.  Every
    subset of a result is as frequent as the most frequent result that
    contains it.
    """
    sets = code_sets(load(spark, tables_dir, "receipts")).where(F.size("codes") >= 1)
    minimum = math.ceil(round(min_fraction * sets.count(), 9))
    return closed_itemsets(sets, max(minimum, 1))


def normal_store_name(c):
    """Lower-case, trimmed, inner white-space runs collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))


def entity_components(receipts: DataFrame) -> DataFrame:
    """``(node, label)``: connected components of the bipartite cnpj / normal-name graph.

    Node ids are prefixed ``c:`` (tax IDs) and ``n:`` (names), so the smallest
    id of a component is its smallest tax ID.  Edges are distinct (cnpj, name)
    pairs, so a dominant store adds one edge per spelling, not per receipt.
    """
    name = normal_store_name(F.col("store"))
    base = receipts.select(F.concat(F.lit("c:"), "cnpj").alias("a"), F.when(name != "", F.concat(F.lit("n:"), name)).alias("b"))
    linked = connected_components(base.dropna().distinct()).select("node", F.col("component").alias("label"))
    alone = base.where(F.col("a").isNotNull()).select(F.col("a").alias("node")).distinct().join(linked, "node", "left_anti")
    return linked.unionByName(alone.withColumn("label", F.col("node")))


def resolve_store_entities(receipts: DataFrame) -> DataFrame:
    """Per cnpj: entity_id (smallest cnpj of its component) and the number of names in it."""
    labels = entity_components(receipts)
    names = (
        labels.where(F.col("node").startswith("n:"))
        .groupBy("label")
        .agg(F.count(F.lit(1)).cast("int").alias("names"))
    )
    return (
        labels.where(F.col("node").startswith("c:"))
        .join(names, "label", "left")
        .select(
            F.substring("node", 3, 1 << 30).alias("cnpj"),
            F.substring("label", 3, 1 << 30).alias("entity_id"),
            F.coalesce("names", F.lit(0)).cast("int").alias("names"),
        )
    )


def store_entity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group tax IDs and store-name spellings linked through receipts into store entities."""
    return resolve_store_entities(load(spark, tables_dir, "receipts"))


def _classifier_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Word and character-trigram features, IDF-weighted, multinomial naive Bayes."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"\s+", toLowercase=True)
    chars = RegexTokenizer(inputCol="text", outputCol="chars", pattern="", toLowercase=True)
    trigrams = NGram(n=3, inputCol="chars", outputCol="trigrams")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features)
    tf_tri = HashingTF(inputCol="trigrams", outputCol="tf_tri", numFeatures=num_features)
    from pyspark.ml.feature import VectorAssembler

    assemble = VectorAssembler(inputCols=["tf_words", "tf_tri"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features")
    indexer = StringIndexer(inputCol="review_label", outputCol="label", handleInvalid="keep")
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.5, modelType="multinomial")
    return Pipeline(stages=[words, chars, trigrams, tf_words, tf_tri, assemble, idf, indexer, nb])


def train_food_type_model(reviews: DataFrame, rules_df: DataFrame, model_path: str) -> tuple[PipelineModel, float]:
    """Train on usable reviews whose review_id is not a multiple of 5; return model and held-out accuracy."""
    rules = load_rules(rules_df)
    usable = reviewed_labels(reviews, rules).select(
        "review_id", F.col("description").alias("text"), "review_label"
    )
    held = F.col("review_id") % 5 == 0
    train = usable.where(~held)
    test = usable.where(held)
    model = _classifier_pipeline().fit(train)
    model.write().overwrite().save(model_path)
    labels = model.stages[7].labels
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    scored = to_label.transform(model.transform(test))
    acc = scored.agg(F.avg((F.col("predicted") == F.col("review_label")).cast("double")).alias("a")).first()["a"]
    return model, float(acc) if acc is not None else float("nan")


def predict_unplaced(model: PipelineModel, silver: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Predicted FOOD_TYPE / IS_FOOD for distinct descriptions no keyword hits."""
    rules = load_rules(rules_df)
    # Checkpointed distinct descriptions keep the keyword filter off the raw lines.
    distinct = description_counts(silver.select("DS_ITEM").where(F.col("DS_ITEM").isNotNull()))
    descs = (
        with_lowered(distinct.select("DS_ITEM"))
        .where(~any_keyword_hits("DS_ITEM", rules, lowered=F.col(LOWERED)))
        .select("DS_ITEM")
    )
    labels = model.stages[7].labels
    to_label = IndexToString(inputCol="prediction", outputCol="FOOD_TYPE", labels=labels)
    scored = to_label.transform(model.transform(descs.withColumn("text", F.col("DS_ITEM"))))
    return scored.select(
        "DS_ITEM",
        "FOOD_TYPE",
        F.when(F.col("FOOD_TYPE") == NON_FOOD, "No").otherwise("Yes").alias("IS_FOOD"),
    )


def learned_food_type_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn categories from reviewer labels; predict one for every description the rules miss."""
    reviews = load(spark, tables_dir, "item_reviews")
    rules_df = load(spark, tables_dir, "category_rules")
    silver = load(spark, tables_dir, "silver_purchases")
    out = new_work_dir(spark, "food_type_model")
    model, accuracy = train_food_type_model(reviews, rules_df, f"{out}/model")
    spark.createDataFrame([(accuracy,)], "held_out_accuracy double").write.mode("overwrite").json(f"{out}/metrics")
    print(json.dumps({"held_out_accuracy": accuracy}))
    return predict_unplaced(model, silver, rules_df)


def entity_sales(receipts: DataFrame) -> DataFrame:
    """Receipts, items and parsed spend per resolved store entity.

    Each receipt with a tax ID is attributed to its tax ID's entity (see
    :func:`resolve_store_entities`); per-receipt item counts and totals come
    from array functions inside the row, so only one aggregation per tax ID
    and a join of the (small) per-cnpj table to the entity map follow.
    """
    from tillroll.plans.receipt_reports import totals_per_receipt

    entities = resolve_store_entities(receipts)
    per_cnpj = (
        totals_per_receipt(receipts.where(F.col("cnpj").isNotNull()))
        .groupBy("cnpj")
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.sum("item_count").cast("bigint").alias("items"),
            F.sum("total_value").alias("total_value"),
        )
    )
    return (
        per_cnpj.join(entities, "cnpj")
        .groupBy("entity_id")
        .agg(
            F.first("names").alias("names"),
            F.count(F.lit(1)).cast("int").alias("tax_ids"),
            F.sum("receipts").cast("bigint").alias("receipts"),
            F.sum("items").cast("bigint").alias("items"),
            F.sum("total_value").alias("total_value"),
        )
    )


def store_entity_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales per store entity after linking tax IDs and name spellings."""
    return entity_sales(load(spark, tables_dir, "receipts"))


# Cross-check SQL: connected components of the cnpj / normal-name graph by
# recursive reachability (set union, so it terminates).
STORE_ENTITY_RESOLUTION_SQL = r"""
WITH RECURSIVE base AS (
  SELECT cnpj, regexp_replace(trim(lower(store)), '\s+', ' ', 'g') AS name FROM receipts
), edges AS (
  SELECT DISTINCT 'c:' || cnpj AS a, 'n:' || name AS b FROM base
  WHERE cnpj IS NOT NULL AND name IS NOT NULL AND name <> ''
), links AS (
  SELECT a, b FROM edges UNION SELECT b, a FROM edges
), nodes AS (
  SELECT DISTINCT 'c:' || cnpj AS node FROM base WHERE cnpj IS NOT NULL
  UNION SELECT b FROM edges
), reach(node, root) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT l.b, r.root FROM reach r JOIN links l ON r.node = l.a
), comp AS (
  SELECT node, min(root) AS label FROM reach GROUP BY node
)
SELECT substr(c.node, 3) AS cnpj, substr(c.label, 3) AS entity_id,
       CAST((SELECT count(*) FROM comp n WHERE n.label = c.label AND n.node LIKE 'n:%') AS INTEGER) AS names
FROM comp c WHERE c.node LIKE 'c:%'
"""


def entity_baskets(receipts: DataFrame) -> DataFrame:
    """``(entity_id, access_key, codes)`` of the receipts rows that name two codes or more and a known store.

    A row without a tax ID belongs to the entity that its store name is
    linked to; without such a link it is left out.
    """
    name = normal_store_name(F.col("store"))
    node = F.coalesce(F.concat(F.lit("c:"), "cnpj"), F.when(name != "", F.concat(F.lit("n:"), name)))
    codes = F.array_distinct(F.filter(F.col("purchase").getField("Código"), lambda c: c.isNotNull()))
    rows = receipts.select(node.alias("node"), "access_key", codes.alias("codes")).where(F.size("codes") >= 2)
    entities = entity_components(receipts).where(F.col("label").startswith("c:"))
    return rows.join(entities, "node").select(F.substring("label", 3, 1 << 30).alias("entity_id"), "access_key", "codes")


def pairs_by_entity(receipts: DataFrame, per: int = 1000, floor: int = 2) -> DataFrame:
    """Code pairs bought together per store entity, on one in ``per`` of its receipts and at least ``floor``.

    Receipts count by distinct ID, so re-sent and corrected copies count once.
    Codes that are too rare for any pair leave the baskets first; the others
    get a number for each entity.  A basket then sends each of its codes once,
    with the numbers of the codes behind it, and the pairs are formed where
    they are counted, so they are never shuffled one by one.
    """
    receipt = Window.partitionBy("entity_id", "access_key")
    rows = entity_baskets(receipts).withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("receipt", F.min("row").over(receipt)).withColumn("resent", F.count("row").over(receipt) > 1)
    baskets = written(rows.drop("access_key"), "entity_baskets")
    counted = baskets.where("row = receipt").groupBy("entity_id").agg(F.count(F.lit(1)).alias("receipts"))
    support = counted.select("entity_id", F.greatest(F.lit(floor), F.ceil(F.col("receipts") / per)).alias("min_support"))
    items = baskets.select("entity_id", "receipt", "row", "resent", F.explode("codes").alias("code"))
    once = items.where("NOT resent").select("entity_id", "code")
    resent = items.where("resent").select("entity_id", "code", "receipt").distinct().select("entity_id", "code")
    sold = once.unionByName(resent).groupBy("entity_id", "code").agg(F.count(F.lit(1)).alias("receipts"))
    frequent = written(sold.join(support, "entity_id").where("receipts >= min_support").drop("receipts"), "frequent_codes")
    numbered = written(numbered_blocks(frequent, "item", 1)[0], "numbered_codes")
    kept = items.join(numbered, ["entity_id", "code"]).select("receipt", "row", "resent", "min_support", "item")
    pruned = kept.groupBy("receipt", "row", "resent", "min_support").agg(F.array_sort(F.collect_list("item")).alias("codes"))
    firsts = pruned.where("NOT resent").select("min_support", "codes", F.posexplode("codes").alias("at", "code_a"))
    behind = firsts.select("min_support", "code_a", F.slice("codes", F.col("at") + 2, F.size("codes")).alias("behind")).where(F.size("behind") > 0)
    # The rows of a re-sent receipt may share pairs, which count once.
    shared = code_pairs(pruned.where("resent"), "receipt", "min_support").distinct()
    sent = behind.unionByName(shared.select("min_support", "code_a", F.array("code_b").alias("behind"))).repartition("code_a")
    pairs = (
        sent.select("code_a", "min_support", F.explode("behind").alias("code_b"))
        .groupBy("code_a", "min_support", "code_b")
        .agg(F.count(F.lit(1)).alias("receipts"))
        .where("receipts >= min_support")
    )
    first = numbered.select("entity_id", F.col("item").alias("code_a"), F.col("code").alias("a"))
    second = numbered.select(F.col("item").alias("code_b"), F.col("code").alias("b"))
    return pairs.join(first, "code_a").join(second, "code_b").select(
        "entity_id", F.least("a", "b").alias("code_a"), F.greatest("a", "b").alias("code_b"), "receipts"
    )


def basket_pairs_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product codes bought together in each store entity."""
    return pairs_by_entity(load(spark, tables_dir, "receipts"))


def _entity_sales_sql() -> str:
    from tillroll.plans.receipt_reports import _amount_sql

    return f"""
WITH ent AS ({STORE_ENTITY_RESOLUTION_SQL}),
r AS (
  SELECT cnpj, coalesce(len(purchase), 0) AS n,
         (SELECT sum({_amount_sql('x."Vl Total"')}) FROM unnest(purchase) AS t(x)) AS v
  FROM receipts WHERE cnpj IS NOT NULL
)
SELECT e.entity_id, any_value(e.names) AS names, CAST(count(DISTINCT r.cnpj) AS INTEGER) AS tax_ids,
       count(*) AS receipts, CAST(sum(r.n) AS BIGINT) AS items, sum(r.v) AS total_value
FROM r JOIN ent e USING (cnpj)
GROUP BY e.entity_id
"""


# Cross-check SQL: receipts, items and spend per resolved store entity.
STORE_ENTITY_SALES_SQL = _entity_sales_sql()


# Cross-check SQL: pairs of codes in a row's basket, counted by distinct receipt within a store entity.
BASKET_PAIRS_BY_STORE_SQL = rf"""
WITH ent AS ({STORE_ENTITY_RESOLUTION_SQL}),
base AS (
  SELECT row_number() OVER () AS rid, access_key, cnpj, regexp_replace(trim(lower(store)), '\s+', ' ', 'g') AS name,
         list_distinct(list_filter([x."Código" for x in coalesce(purchase, [])], lambda c: c IS NOT NULL)) AS codes
  FROM receipts
), by_name AS (
  SELECT DISTINCT b.name, e.entity_id FROM base b JOIN ent e USING (cnpj) WHERE b.name <> ''
), baskets AS (
  SELECT b.rid, b.access_key, b.codes, coalesce(e.entity_id, n.entity_id) AS entity_id
  FROM base b LEFT JOIN ent e ON b.cnpj = e.cnpj LEFT JOIN by_name n ON b.cnpj IS NULL AND b.name = n.name
  WHERE len(b.codes) >= 2 AND coalesce(e.entity_id, n.entity_id) IS NOT NULL
), support AS (
  SELECT entity_id, greatest(2, ceil(count(DISTINCT access_key) / 1000.0)) AS least_receipts FROM baskets GROUP BY 1
), codes AS (SELECT entity_id, access_key, rid, unnest(codes) AS code FROM baskets)
SELECT x.entity_id, x.code AS code_a, y.code AS code_b, count(DISTINCT x.access_key) AS receipts
FROM codes x JOIN codes y ON x.rid = y.rid AND x.code < y.code JOIN support s ON s.entity_id = x.entity_id
GROUP BY ALL HAVING count(DISTINCT x.access_key) >= any_value(s.least_receipts)
"""
