"""Property tests: Spark results against small pure-Python oracles."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.parsing import parse_decimal_comma
from tillroll.operators.categorize import categorize
from tillroll.operators.reshape import flatten_receipts

JAVA_SPACE = " \t\n\x0b\f\r"
PLAIN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def python_amount(text):
    if text is None:
        return None
    cleaned = text.replace(",", ".").strip(JAVA_SPACE)
    return float(cleaned) if PLAIN.fullmatch(cleaned) else None


amount_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789,.-+eE R$\t", max_size=10),
    st.from_regex(r"-?[0-9]{1,4}(,[0-9]{1,3})?", fullmatch=True),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(amount_text, min_size=1, max_size=60))
def test_amount_parsing_matches_python(spark, texts):
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(
        parse_decimal_comma("t").alias("v")
    ).collect()
    for text, row in zip(texts, got):
        expected = python_amount(text)
        if expected is None:
            assert row["v"] is None, text
        else:
            assert row["v"] == expected, text


# Rule rows made up for the test; some keywords contain others.
RULES = [(0, "Non-food", "No", "gel"), (1, "Vegetable", "Yes", "tomate"), (3, "Dairy", "Yes", "leite"),
         (5, "Seasoning", "Yes", "sal"), (7, "Snack", "Yes", "gelatina"), (8, "Fruit", "Yes", "maçã"),
         (8, "Fruit", "Yes", "uva")]


def python_label(desc):
    if desc is None:
        return ("No", "Non-food")
    lowered = desc.lower()
    hits = [r for r in RULES if r[3] in lowered]
    if not hits:
        return ("No", "Non-food")
    best = min(hits)
    return (best[2], best[1])


description = st.one_of(
    st.none(),
    st.lists(st.sampled_from(["TOMATE", "LEITE", "GEL", "ATINA", "SAL", "AME", "MAÇÃ", "MACA", "UVA", " ", "x"]),
             max_size=5).map("".join),
)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(description, min_size=100, max_size=300))
def test_labels_match_python(spark, descriptions):
    rules = spark.createDataFrame(RULES, "priority int, label string, is_food string, keyword string")
    rows = spark.createDataFrame([(i, d) for i, d in enumerate(descriptions)], "id int, DS_ITEM string")
    got = {r["id"]: (r["IS_FOOD"], r["FOOD_TYPE"]) for r in categorize(rows, rules).collect()}
    assert got == {i: python_label(d) for i, d in enumerate(descriptions)}


def test_flatten_row_count_is_sum_of_list_sizes(spark, data_root):
    receipts = spark.read.parquet(f"{data_root}/odd/receipts.parquet")
    sizes = [len(r["purchase"]) for r in receipts.select("purchase").collect() if r["purchase"] is not None]
    assert flatten_receipts(receipts).count() == sum(sizes)
