"""Feature reports against their reference SQL, on clean and on odd tables."""

import pytest

from cartlens.plans import feature_reports as reports
from cartlens.plans.oracles import oracle_sql

from compare import assert_same

EXACT = [
    ("load_tables", reports.load_tables_report),
    ("union_order_lines", reports.union_order_lines),
    ("enrich_lines", reports.enrich_lines),
    ("product_order_counts", reports.product_order_counts),
    ("top_products", reports.top_products),
    ("flag_popular", reports.flag_popular),
    ("flag_organic", reports.flag_organic),
    ("flag_aisle_categories", reports.flag_aisle_categories),
    ("flag_grocery_departments", reports.flag_grocery_departments),
    ("order_sizes", reports.order_sizes),
    ("size_category", reports.size_category),
    ("split_history_target", reports.split_history_target),
    ("basket_features", reports.basket_features),
    ("drop_incomplete", reports.drop_incomplete),
    ("select_features", reports.select_features),
    ("dataset_summary", reports.dataset_summary),
    ("column_cardinality", reports.column_cardinality),
    ("organic_share", reports.organic_share),
    ("aisle_department_check", reports.aisle_department_check),
    ("order_size_histogram", reports.order_size_histogram),
    ("top_aisles", reports.top_aisles),
    ("preview_table", reports.preview_table),
    ("top_products_pivot", reports.top_products_pivot),
    ("reorder_rate_by_department", reports.reorder_rate_by_department),
    ("order_gap_profile", reports.order_gap_profile),
]


@pytest.mark.parametrize("name,report", EXACT, ids=[n for n, _ in EXACT])
def test_report_matches_sql_on_odd_tables(spark, odd_dir, name, report):
    assert_same(report(spark, odd_dir), odd_dir, oracle_sql(name))


@pytest.mark.parametrize("name,report", EXACT, ids=[n for n, _ in EXACT])
def test_report_matches_sql_on_small_tables(spark, small_dir, name, report):
    assert_same(report(spark, small_dir), small_dir, oracle_sql(name))
