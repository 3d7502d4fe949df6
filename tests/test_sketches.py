"""Approximate reports against exact answers computed by brute force."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tillroll.operators.categorize import any_keyword_hits, load_rules
from tillroll.plans import labelling, silver_reports


def test_approx_distinct_within_bound(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r["STORE"]: r["estimated_distinct"] for r in silver_reports.approx_distinct_descriptions_per_store(spark, tables).collect()}
    exact = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/silver_purchases.parquet").select("STORE", "DS_ITEM").collect():
        if r["STORE"] is not None and r["DS_ITEM"] is not None:
            exact[r["STORE"]].add(r["DS_ITEM"])
    assert set(got) == set(exact)
    for store, values in exact.items():
        assert abs(got[store] - len(values)) <= 0.05 * len(values)


def test_approx_distinct_receipts_within_bound(spark, data_root):
    from tillroll.plans import receipt_reports

    tables = f"{data_root}/sf0.01"
    got = {r["cnpj"]: r["estimated_receipts"] for r in receipt_reports.approx_distinct_receipts_per_store(spark, tables).collect()}
    exact = defaultdict(set)
    for r in spark.read.parquet(f"{tables}/receipts.parquet").select("cnpj", "access_key").collect():
        if r["cnpj"] is not None:
            exact[r["cnpj"]].add(r["access_key"])
    assert set(got) == set(exact)
    for cnpj, keys in exact.items():
        assert abs(got[cnpj] - len(keys)) <= 0.05 * len(keys)


def test_quantiles_within_rank_bound(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r["CD_ITEM"]: r for r in silver_reports.approx_unit_price_quantiles(spark, tables).collect()}
    prices = defaultdict(list)
    for r in spark.read.parquet(f"{tables}/silver_purchases.parquet").select("CD_ITEM", "VL_UNIT").collect():
        if r["CD_ITEM"] is not None and r["VL_UNIT"] is not None and r["VL_UNIT"] > 0:
            prices[r["CD_ITEM"]].append(r["VL_UNIT"])
    assert set(got) == set(prices)
    for code, values in prices.items():
        values.sort()
        n = len(values)
        assert got[code]["line_count"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo = values[max(1, math.ceil((q - 0.01) * n)) - 1]
            hi = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert lo <= got[code][col] <= hi


def test_top_unmatched_thresholds(spark, data_root):
    tables = f"{data_root}/sf0.01"
    silver = spark.read.parquet(f"{tables}/silver_purchases.parquet")
    rules = load_rules(spark.read.parquet(f"{tables}/category_rules.parquet"))
    got = {r["DS_ITEM"]: r["estimated_lines"] for r in labelling.top_unmatched(silver, rules).collect()}
    flags = silver.select("DS_ITEM", any_keyword_hits("DS_ITEM", rules).alias("hit")).collect()
    n = len(flags)
    exact = Counter(r["DS_ITEM"] for r in flags if r["DS_ITEM"] is not None and not r["hit"])
    for d, f in exact.items():
        if f >= 0.001 * n:
            assert d in got
        if f < 0.0005 * n:
            assert d not in got
    for d, est in got.items():
        assert abs(est - exact[d]) <= 0.0005 * n
