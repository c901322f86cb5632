"""Jobs over plain tables return the same results as their DuckDB reference queries."""

import pytest

from shelfwork.plans import (
    adhoc,
    adhoc_sql,
    clients,
    clients_sql,
    crawl,
    crawl_sql,
    estimates,
    estimates_sql,
    harvest,
    harvest_sql,
    loading,
    loading_sql,
    priority,
    priority_sql,
    refreshes,
    refreshes_sql,
    review_reports,
    review_reports_sql,
    tags,
    tags_sql,
)
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    adhoc.steady_sellers: adhoc_sql.STEADY_SELLERS,
    adhoc.largest_sales: adhoc_sql.LARGEST_SALES,
    adhoc.strong_recent_weeks: adhoc_sql.STRONG_RECENT_WEEKS,
    adhoc.value_counts: adhoc_sql.VALUE_COUNTS,
    adhoc.monthly_marketplace_sales: adhoc_sql.MONTHLY_MARKETPLACE_SALES,
    clients.client_attribute: clients_sql.CLIENT_ATTRIBUTE,
    clients.client_weekly_sales: clients_sql.CLIENT_WEEKLY_SALES,
    clients.eligible_clients: clients_sql.ELIGIBLE_CLIENTS,
    clients.marketplace_items: clients_sql.MARKETPLACE_ITEMS,
    crawl.expand_seeds: crawl_sql.EXPAND_SEEDS,
    crawl.filter_pages: crawl_sql.FILTER_PAGES,
    crawl.lookup_pages: crawl_sql.LOOKUP_PAGES,
    crawl.start_pages: crawl_sql.START_PAGES,
    estimates.approx_share_cutoff: estimates_sql.SHARE_CUTOFF,
    harvest.image_copies: harvest_sql.IMAGE_COPIES,
    loading.conform_to_table: loading_sql.CONFORM_TO_TABLE,
    loading.insert_keep_existing: loading_sql.INSERT_KEEP_EXISTING,
    loading.insert_rows: loading_sql.INSERT_ROWS,
    loading.rewrite_table: loading_sql.WORKING_CATALOG,
    loading.scan_jdbc: loading_sql.CLIENT_CATALOG_ROWS,
    loading.upsert_overwrite: loading_sql.UPSERT_OVERWRITE,
    loading.upsert_supplied_columns: loading_sql.UPSERT_SUPPLIED_COLUMNS,
    priority.active_clients: priority_sql.ACTIVE_CLIENTS,
    priority.catalog_sales: priority_sql.CATALOG_SALES,
    priority.open_candidates: priority_sql.OPEN_CANDIDATES,
    priority.priority_items: priority_sql.PRIORITY_ITEMS,
    priority.priority_items_scoped: priority_sql.PRIORITY_ITEMS_SCOPED,
    priority.priority_monthly_runs: priority_sql.PRIORITY_MONTHLY_RUNS,
    priority.priority_tracker: priority_sql.PRIORITY_TRACKER,
    priority.rank_clients: priority_sql.RANK_CLIENTS,
    priority.review_candidates: priority_sql.REVIEW_CANDIDATES,
    priority.scan_records: priority_sql.SCAN_RECORDS,
    refreshes.review_follow_up: refreshes_sql.REVIEW_FOLLOW_UP,
    refreshes.weekly_fact_refresh: refreshes_sql.WEEKLY_FACT_REFRESH,
    review_reports.fallback_review_items: review_reports_sql.FALLBACK_REVIEW_ITEMS,
    review_reports.picks_by_tag: review_reports_sql.PICKS_BY_TAG,
    review_reports.review_backlog: review_reports_sql.REVIEW_BACKLOG,
    review_reports.running_sales: review_reports_sql.RUNNING_SALES,
    review_reports.share_sensitivity: review_reports_sql.SHARE_SENSITIVITY,
    review_reports.top_share_by_marketplace: review_reports_sql.TOP_SHARE_BY_MARKETPLACE,
    tags.answer_tag_requests: tags_sql.ANSWER_TAG_REQUESTS,
    tags.facts_with_all_tags: tags_sql.FACTS_WITH_ALL_TAGS,
    tags.facts_with_any_tag: tags_sql.FACTS_WITH_ANY_TAG,
    tags.item_tag_sets: tags_sql.ITEM_TAG_SETS,
    tags.items_with_all_tags: tags_sql.ITEMS_WITH_ALL_TAGS,
    tags.tag_comparison: tags_sql.TAG_COMPARISON,
    tags.tag_comparison_per_tag: tags_sql.TAG_COMPARISON_PER_TAG,
    tags.tag_sales_by_week: tags_sql.TAG_SALES_BY_WEEK,
    tags.tag_vocabulary: tags_sql.TAG_VOCABULARY,
    tags.validate_requests: tags_sql.VALIDATE_REQUESTS,
    tags.weekly_slice: tags_sql.WEEKLY_SLICE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)
