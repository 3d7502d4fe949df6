import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.operators.search import filter_any_pair, pair_search_sql, pattern_join, search_per_pair

# Purchase rows made up for the test.
ITEMS = [
    ("101", "TOMATE ITALIANO", "Mercado Aurora"),
    ("102", "MOLHO DE TOMATE", "Mercado Aurora"),
    ("103", "GUISADO BOVINO", "Mercado Aurora"),
    ("104", "ESPONJA", "Loja Central"),
    ("105", None, "Loja Central"),
    ("106", "AGUA D'AGUA", None),
    ("107", "PAO C\\ SAL", "Loja Central"),
]


def items_df(spark):
    return spark.createDataFrame(ITEMS, "CD_ITEM string, DS_ITEM string, STORE string")


def pairs_df(spark, pairs):
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "term_id bigint, item string, loja string")


def codes(df):
    return sorted(r["CD_ITEM"] for r in df.collect())


CASES = [
    ([("guisado", "AURORA"), ("tomate", "AURORA")], ["101", "102", "103"], ["101", "102", "103"]),
    ([("tomate", "AURORA"), ("molho", "aurora")], ["101", "102", "102"], ["101", "102"]),
    ([("tomate", "central")], [], []),
    ([("t_mate", "aurora")], ["101", "102"], ["101", "102"]),
    ([("", "central")], ["104", "107"], ["104", "107"]),
    ([("d'agua", "aurora")], [], []),
    ([("c\\ s", "central")], ["107"], ["107"]),
    ([(None, "central"), ("esponja", None)], [], []),
]


def test_fixture_pairs(spark):
    items = items_df(spark)
    p = pairs_df(spark, [pair for pairs, *_ in CASES for pair in pairs])
    case_of = [n for n, (pairs, *_) in enumerate(CASES) for _ in pairs]
    expected = sorted((n, code) for n, (_, per_pair, _) in enumerate(CASES) for code in per_pair)
    untyped = {c: F.lit(None).cast("double") for c in ("QTDE", "VL_UNIT", "VL_TOTAL")}
    purchases = items.withColumns(untyped | {"UN": F.lit(None).cast("string"), "PURCHASED_AT": F.lit(None).cast("timestamp")})
    for found in (pattern_join(items, p), pair_search_sql(spark, purchases, p)):
        assert sorted((case_of[r["term_id"]], r["CD_ITEM"]) for r in found.collect()) == expected
    assert codes(search_per_pair(items, p)) == sorted(code for _, code in expected)
    assert codes(filter_any_pair(items, p)) == sorted({code for _, code in expected})
    for pairs, _, once in CASES[:2]:
        assert codes(filter_any_pair(items, pairs_df(spark, pairs))) == once, pairs


def test_no_pairs_gives_no_rows(spark):
    empty = spark.createDataFrame([], "term_id bigint, item string, loja string")
    assert pattern_join(items_df(spark), empty).count() == 0
    assert filter_any_pair(items_df(spark), empty).count() == 0


def test_literal_mode_has_no_wildcards(spark):
    p = pairs_df(spark, [("t_mate", "aurora")])
    assert codes(pattern_join(items_df(spark), p, mode="literal")) == []
    p = pairs_df(spark, [("tomate", "aurora")])
    assert codes(pattern_join(items_df(spark), p, mode="literal")) == ["101", "102"]


@pytest.mark.parametrize("mode", ["like", "literal"])
def test_search_equals_a_test_of_every_pair(spark, mode):
    rng = random.Random(3)

    def word(n):
        return "".join(rng.choices("abÇ%_ '", k=n))

    items = [(str(i), rng.choice([None, "", word(12), word(2)]), rng.choice([None, word(4), word(9)])) for i in range(60)]
    pairs = [(i, rng.choice([None, "", "%", word(1), word(2), word(4)]), rng.choice([None, "", word(1), word(2)])) for i in range(1500)]

    def found(text, term):
        pattern = "".join({"%": ".*", "_": "."}.get(c, re.escape(c)) if mode == "like" else re.escape(c) for c in term.lower())
        return re.search(pattern, text.lower(), re.DOTALL)

    expected = Counter(
        (code, n) for code, text, store in items for n, item, loja in pairs
        if None not in (text, store, item, loja) and found(text, item) and found(store, loja)
    )
    rows = spark.createDataFrame(items, "CD_ITEM string, DS_ITEM string, STORE string")
    terms = spark.createDataFrame(pairs, "term_id long, item string, loja string")
    assert Counter((r["CD_ITEM"], r["term_id"]) for r in pattern_join(rows, terms, mode).collect()) == expected
    assert sorted(r["CD_ITEM"] for r in filter_any_pair(rows, terms, mode).collect()) == sorted({code for code, _ in expected})
