import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators import itemsets
from tillroll.plans import mining

# Baskets made up for the test; 'x' appears everywhere, 'e' is rare.
BASKETS = [["a", "b", "x"], ["a", "b", "x"], ["a", "c", "x"], ["b", "c", "x"], ["a", "b", "c", "x"],
           ["d", "x", None], ["d", "x"], [], None, ["e"], ["a", "a", "b"]]


def receipts(spark, baskets):
    rows = [([{"Código": c} for c in b] if b is not None else None,) for b in baskets]
    return spark.createDataFrame(rows, "purchase array<struct<`Código`:string>>")


def closed_by_hand(sets, minimum):
    """Closed sets are the intersections of rows: build all of them, then count."""
    closed = set()
    for s in sets:
        closed |= {s} | {s & c for c in closed}
    support = {c: sum(c <= s for s in sets) for c in closed if c}
    return {tuple(sorted(c)): n for c, n in support.items() if n >= minimum}


@pytest.mark.parametrize("cells, minimum", [(itemsets.CELLS, 1), (itemsets.CELLS, 2), (60, 2), (20, 4)])
def test_closed_itemsets_equal_all_intersections(spark, monkeypatch, cells, minimum):
    monkeypatch.setattr(itemsets, "CELLS", cells)
    rng = random.Random(minimum)
    sets = [frozenset(rng.choices("abcdefgh", weights=[9, 7, 5, 4, 3, 2, 1, 1], k=rng.randint(1, 7))) for _ in range(40)]
    if cells == itemsets.CELLS:
        sets += [frozenset(map(str, range(30)))] * 2  # a large basket that was sent twice
    frame = spark.createDataFrame([(sorted(s),) for s in sets], "codes array<string>").repartition(3)
    got = itemsets.closed_itemsets(frame, minimum).collect()
    assert {tuple(r["items"]): r["support"] for r in got} == closed_by_hand(sets, minimum)
    assert len(got) == len({tuple(r["items"]) for r in got}) and all(r["size"] == len(r["items"]) for r in got)


def test_no_baskets_give_no_itemsets(spark):
    assert itemsets.closed_itemsets(spark.createDataFrame([], "codes array<string>"), 1).count() == 0


def test_pair_counts_match_brute_force(spark):
    got = {(r["code_a"], r["code_b"]): r["receipts"] for r in mining.pair_cooccurrence(receipts(spark, BASKETS)).collect()}
    counts = Counter()
    sets = [sorted(set(c for c in b if c is not None)) for b in BASKETS if b]
    for s in sets:
        counts.update(itertools.combinations(s, 2))
    b = sum(1 for s in sets if len(s) >= 2)
    threshold = max(2, math.ceil(0.001 * b))
    assert got == {p: c for p, c in counts.items() if c >= threshold}


def test_entity_resolution_matches_union_find(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows = spark.read.parquet(f"{tables}/receipts.parquet").select("cnpj", "store").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def norm(s):
        return " ".join(s.lower().split()) if s is not None else None

    for r in rows:
        if r["cnpj"] is not None:
            parent.setdefault(("c", r["cnpj"]), ("c", r["cnpj"]))
        n = norm(r["store"])
        if r["cnpj"] is not None and n:
            parent.setdefault(("n", n), ("n", n))
            a, b = find(("c", r["cnpj"])), find(("n", n))
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for node in parent:
        comps.setdefault(find(node), []).append(node)
    expected = {}
    for members in comps.values():
        cnpjs = sorted(m[1] for m in members if m[0] == "c")
        names = sum(1 for m in members if m[0] == "n")
        for c in cnpjs:
            expected[c] = (cnpjs[0], names)
    got = {r["cnpj"]: (r["entity_id"], r["names"]) for r in mining.store_entity_resolution(spark, tables).collect()}
    assert got == expected


def test_classifier_held_out_accuracy(spark, data_root, scratch):
    tables = f"{data_root}/sf0.01"
    reviews = spark.read.parquet(f"{tables}/item_reviews.parquet")
    rules = spark.read.parquet(f"{tables}/category_rules.parquet")
    model, accuracy = mining.train_food_type_model(reviews, rules, f"{scratch}/model")
    assert accuracy >= 0.8
    silver = spark.read.parquet(f"{tables}/silver_purchases.parquet")
    out = mining.predict_unplaced(model, silver, rules)
    labels = {r["label"] for r in rules.select("label").distinct().collect()}
    rows = out.collect()
    assert len({r["DS_ITEM"] for r in rows}) == len(rows)
    assert all(r["FOOD_TYPE"] in labels and r["IS_FOOD"] == ("No" if r["FOOD_TYPE"] == "Non-food" else "Yes") for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_itemsets_of_the_tables_are_closed_and_lose_no_pair(spark, data_root, scale):
    receipts = spark.read.parquet(f"{data_root}/{scale}/receipts.parquet")
    sets = [frozenset(r["codes"]) for r in mining.code_sets(receipts).collect() if r["codes"]]
    minimum = math.ceil(round(0.005 * len(sets), 9))
    got = {frozenset(r["items"]): r["support"] for r in mining.frequent_itemsets(spark, f"{data_root}/{scale}").collect()}
    for items, support in got.items():
        holders = [s for s in sets if items <= s]
        assert support == len(holders) >= minimum and frozenset.intersection(*holders) == items
    pairs = Counter(frozenset(p) for s in sets for p in itertools.combinations_with_replacement(s, 2))
    for pair, n in pairs.items():
        assert n < minimum or frozenset.intersection(*(s for s in sets if pair <= s)) in got


def test_entity_sales_add_up(spark, data_root):
    tables = f"{data_root}/odd"
    receipts = spark.read.parquet(f"{tables}/receipts.parquet")
    entities = {r["cnpj"]: r["entity_id"] for r in mining.resolve_store_entities(receipts).collect()}
    expected = Counter()
    for r in receipts.select("cnpj").collect():
        if r["cnpj"] is not None:
            expected[entities[r["cnpj"]]] += 1
    got = {r["entity_id"]: r for r in mining.entity_sales(receipts).collect()}
    assert {k: v["receipts"] for k, v in got.items()} == dict(expected)
    tax_ids = Counter(entities.values())
    assert {k: v["tax_ids"] for k, v in got.items()} == dict(tax_ids)


def test_a_long_chain_of_stores_is_one_entity(spark):
    # Made-up stores: each tax ID shares one printed name with the next.
    rows = [(f"{i:014d}", name) for i in range(150) for name in (f"\tloja {i}", f"LOJA  {i + 1} ")]
    got = mining.resolve_store_entities(spark.createDataFrame(rows, "cnpj string, store string")).collect()
    assert len(got) == 150 and {r["entity_id"] for r in got} == {"0" * 14}


def test_rows_of_one_receipt_count_their_pairs_once(spark):
    # Made-up receipts: (ID, tax ID, codes).
    rows = [("r1", "1", ["b", "a"]), ("r1", "1", ["a", "b", "c"]), ("r2", "1", ["c", "a", "b"]), ("r3", "1", ["a", "c", "d"]),
            ("r1", "2", ["a", "b"]), ("r4", "2", ["a", None])]
    receipts = spark.createDataFrame(
        [(k, t, f"store {t}", [(c,) for c in codes]) for k, t, codes in rows],
        "access_key string, cnpj string, store string, purchase array<struct<`Código`:string>>",
    )
    pairs = mining.pairs_by_entity(receipts)
    assert sorted(map(tuple, pairs.collect())) == [("1", "a", "b", 2), ("1", "a", "c", 3), ("1", "b", "c", 2)]
