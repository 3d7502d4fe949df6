"""Each report against the SQL constant stated beside it, on two table folders.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.001`` is a plain
small scale.
"""

import pytest

from tests.conftest import duck
from tests.helpers import bag
from tillroll.plans import document_rights, labelling, mining, publishing, receipt_reports, searching, silver_reports

PAIRS = [
    (silver_reports.store_daily_sales, silver_reports.STORE_DAILY_SALES_SQL),
    (silver_reports.line_total_mismatch, silver_reports.LINE_TOTAL_MISMATCH_SQL),
    (silver_reports.unit_price_by_month, silver_reports.UNIT_PRICE_BY_MONTH_SQL),
    (silver_reports.top_products_per_store, silver_reports.TOP_PRODUCTS_PER_STORE_SQL),
    (silver_reports.price_outliers, silver_reports.PRICE_OUTLIERS_SQL),
    (silver_reports.store_price_level, silver_reports.STORE_PRICE_LEVEL_SQL),
    (labelling.category_price_index, labelling.CATEGORY_PRICE_INDEX_SQL),
    (silver_reports.repeated_purchase_lines, silver_reports.REPEATED_PURCHASE_LINES_SQL),
    (silver_reports.purchase_preview, silver_reports.PURCHASE_PREVIEW_SQL),
    (receipt_reports.basket_size_histogram, receipt_reports.BASKET_SIZE_HISTOGRAM_SQL),
    (receipt_reports.receipt_totals, receipt_reports.RECEIPT_TOTALS_SQL),
    (receipt_reports.state_sales_summary, receipt_reports.STATE_SALES_SUMMARY_SQL),
    (receipt_reports.store_name_variants, receipt_reports.STORE_NAME_VARIANTS_SQL),
    (receipt_reports.duplicate_receipt_report, receipt_reports.DUPLICATE_RECEIPT_REPORT_SQL),
    (receipt_reports.explode_receipt_items, receipt_reports.EXPLODE_RECEIPT_ITEMS_SQL),
    (receipt_reports.parse_purchase_dates, receipt_reports.PARSE_PURCHASE_DATES_SQL),
    (receipt_reports.parse_item_amounts, receipt_reports.PARSE_ITEM_AMOUNTS_SQL),
    (receipt_reports.parse_item_amounts_grouped, receipt_reports.PARSE_ITEM_AMOUNTS_GROUPED_SQL),
    (receipt_reports.flatten_receipts, receipt_reports.FLATTEN_RECEIPTS_SQL),
    (labelling.categorize_items, labelling.CATEGORIZE_ITEMS_SQL),
    (labelling.category_line_counts, labelling.CATEGORY_LINE_COUNTS_SQL),
    (labelling.non_food_breakdown, labelling.NON_FOOD_BREAKDOWN_SQL),
    (labelling.keyword_coverage, labelling.KEYWORD_COVERAGE_SQL),
    (labelling.multi_label_descriptions, labelling.MULTI_LABEL_DESCRIPTIONS_SQL),
    (labelling.unmatched_description_queue, labelling.UNMATCHED_DESCRIPTION_QUEUE_SQL),
    (labelling.unmatched_token_frequency, labelling.UNMATCHED_TOKEN_FREQUENCY_SQL),
    (labelling.unmatched_item_log, labelling.UNMATCHED_ITEM_LOG_SQL),
    (labelling.food_spend_share_by_month, labelling.FOOD_SPEND_SHARE_BY_MONTH_SQL),
    (labelling.review_rule_agreement, labelling.REVIEW_RULE_AGREEMENT_SQL),
    (labelling.keyword_suggestions_from_reviews, labelling.KEYWORD_SUGGESTIONS_FROM_REVIEWS_SQL),
    (searching.purchase_pair_search, searching.PURCHASE_PAIR_SEARCH_SQL),
    (searching.purchase_pair_search_literal, searching.PURCHASE_PAIR_SEARCH_LITERAL_SQL),
    (searching.pair_match_counts, searching.PAIR_MATCH_COUNTS_SQL),
    (searching.search_terms_validation, searching.SEARCH_TERMS_VALIDATION_SQL),
    (searching.purchase_search_per_pair, searching.PURCHASE_SEARCH_PER_PAIR_SQL),
    (searching.purchase_search_any_pair, searching.PURCHASE_SEARCH_ANY_PAIR_SQL),
    (searching.categorized_search_matches, searching.CATEGORIZED_SEARCH_MATCHES_SQL),
    (publishing.silver_to_gold, publishing.SILVER_TO_GOLD_SQL),
    (publishing.gold_store_category_month, labelling.GOLD_STORE_CATEGORY_MONTH_SQL),
    (publishing.receipts_to_gold, publishing.RECEIPTS_TO_GOLD_SQL),
    (publishing.silver_overwrite_reload, publishing.SILVER_OVERWRITE_RELOAD_SQL),
    (publishing.silver_append_batch, publishing.SILVER_APPEND_BATCH_SQL),
    (publishing.gold_incremental_refresh, publishing.GOLD_INCREMENTAL_REFRESH_SQL),
    (mining.product_pair_cooccurrence, mining.PRODUCT_PAIR_COOCCURRENCE_SQL),
    (labelling.shadowed_keywords, labelling.SHADOWED_KEYWORDS_SQL),
    (labelling.row_count, labelling.ROW_COUNT_SQL),
    (labelling.filter_non_food, labelling.FILTER_NON_FOOD_SQL),
    (publishing.csv_gold_round_trip, publishing.CSV_GOLD_ROUND_TRIP_SQL),
    (mining.store_entity_resolution, mining.STORE_ENTITY_RESOLUTION_SQL),
    (mining.store_entity_sales, mining.STORE_ENTITY_SALES_SQL),
    (mining.basket_pairs_by_store, mining.BASKET_PAIRS_BY_STORE_SQL),
    (document_rights.licence_conflicts, document_rights.LICENCE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_report_matches_sql(spark, data_root, folder, query, sql):
    tables = f"{data_root}/{folder}"
    got = [tuple(r) for r in query(spark, tables).collect()]
    expected = duck(tables).execute(sql).fetchall()
    assert bag(got) == bag(expected)
