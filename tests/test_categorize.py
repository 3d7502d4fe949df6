import pytest
from pyspark.sql import functions as F

from tillroll.operators.categorize import RuleTableTooLarge, categorize, load_rules
from tillroll.plans.labelling import coverage

# Invented keywords for the test: one inside another, accents, a dot, a repeated row.
RULES = [
    (0, "Non-food", "No", "zorfa"), (0, "Non-food", "No", "plimo"), (0, "Non-food", "No", "gub"),
    (1, "Vegetable", "Yes", "turmo"),
    (2, "Meat", "Yes", "quenado"), (2, "Meat", "Yes", "pirguiça"),
    (3, "Dairy", "Yes", "leume"), (3, "Dairy", "Yes", "quelho"), (3, "Dairy", "Yes", "v.trunche"),
    (4, "Beverage", "Yes", "sivo"),
    (5, "Seasoning", "Yes", "motro"), (5, "Seasoning", "Yes", "rud"),
    (6, "Grain", "Yes", "arlux"), (6, "Grain", "Yes", "fiu"),
    (7, "Snack", "Yes", "brisclo"), (7, "Snack", "Yes", "gubatina"), (7, "Snack", "Yes", "fiudequelho"),
    (8, "Fruit", "Yes", "binata"), (8, "Fruit", "Yes", "nopa"), (8, "Fruit", "Yes", "iva"), (8, "Fruit", "Yes", "numão"),
    (8, "Fruit", "Yes", "iva"),  # a repeated rule row changes nothing
]

CASES = [
    ("TURMO ITALIANO", "Vegetable"), ("QUENADO BOVINO", "Meat"), ("LEUME INTEGRAL", "Dairy"),
    ("ARLUX BRANCO", "Grain"), ("BRISCLO", "Snack"), ("BINATA PRATA", "Fruit"), ("ZORFA", "Non-food"),
    ("PLIMO DE LEUME", "Non-food"), ("GUBATINA", "Non-food"), ("FIUDEQUELHO", "Dairy"),
    ("MOTRO DE TURMO", "Vegetable"), ("SIVO DE IVA", "Beverage"), ("NOPARRAO", "Fruit"),
    ("RUDAME", "Seasoning"), ("NUMÃO", "Fruit"), ("NUMAO", "Non-food"), ("MAÇÃ", "Non-food"),
    ("PIRGUIÇA", "Meat"), ("V.TRUNCHE", "Dairy"), ("VXTRUNCHE", "Non-food"), ("OVOS", "Non-food"),
    (None, "Non-food"), ("", "Non-food"), ("turmo", "Vegetable"),
]


def rules_df(spark):
    return spark.createDataFrame(RULES, "priority int, label string, is_food string, keyword string")


def test_fixture_labels(spark):
    items = spark.createDataFrame([(d, i) for i, (d, _) in enumerate(CASES)], "DS_ITEM string, id int")
    out = {r["id"]: r for r in categorize(items, rules_df(spark)).collect()}
    assert len(out) == len(CASES)
    for i, (desc, label) in enumerate(CASES):
        assert out[i]["FOOD_TYPE"] == label, desc
        assert out[i]["IS_FOOD"] == ("No" if label == "Non-food" else "Yes"), desc


def test_row_count_preserved_and_columns_appended(spark):
    items = spark.createDataFrame([("LEUME", 1.0)] * 3 + [(None, 2.0)], "DS_ITEM string, VL_TOTAL double")
    out = categorize(items, rules_df(spark))
    assert out.count() == 4
    assert out.columns == ["DS_ITEM", "VL_TOTAL", "IS_FOOD", "FOOD_TYPE"]


def test_any_number_of_rules_labels_each_description(spark):
    rules = [(i % 9, f"label {i % 9}", "Yes", f"{i:x}z") for i in range(3_000)]
    texts = [f"{i:X}Z" for i in range(0, 6_000, 7)] + ["", None]
    items = spark.createDataFrame([(t, "kept") for t in texts], "DS_ITEM string, text string")
    table = spark.createDataFrame(rules, "priority int, label string, is_food string, keyword string")
    got = categorize(items, table).collect()
    first = {t: min((p, label) for p, label, _, k in [*rules, (9, "Non-food", "", "")] if k in (t or "").lower())[1] for t in texts}
    assert {r["DS_ITEM"]: r["FOOD_TYPE"] for r in got} == first and len(got) == len(texts)


def test_shadowed_keyword_never_decides(spark):
    items = spark.createDataFrame([("GUBATINA",), ("FIUDEQUELHO",)], "DS_ITEM string")
    rdf = rules_df(spark)
    stats = {(r["priority"], r["keyword"]): r for r in coverage(items, rdf, load_rules(rdf)).collect()}
    assert stats[(7, "gubatina")]["hit_lines"] == 1 and stats[(7, "gubatina")]["deciding_lines"] == 0
    assert stats[(7, "fiudequelho")]["deciding_lines"] == 0
    assert stats[(0, "gub")]["deciding_lines"] == 1


def test_oversized_rule_table_is_refused(spark):
    with pytest.raises(RuleTableTooLarge):
        load_rules(rules_df(spark), max_rules=10)
