"""DuckDB SQL for the expected output of the sales streams once all rows are processed."""

from shelfwork.plans.priority_sql import ACTIVE_CLIENTS, ascii_lower
from shelfwork.plans.tags_sql import COMPARED_TAG_SETS, FACT_TOTALS

REVIEW_TOTALS = f"""
    SELECT client_id, count(*) AS sale_count, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales,
           max(sale_date) AS last_sale
    FROM entry_sales JOIN catalog_entries USING (catalog_key)
    WHERE client_id IN ({ACTIVE_CLIENTS}) AND {ascii_lower("status")} LIKE '%need%review%'
    GROUP BY client_id
"""

LATEST_FACTS = """
    SELECT * FROM weekly_facts WHERE asin IS NOT NULL AND tld IS NOT NULL AND week_beginning IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY asin, tld, week_beginning
        ORDER BY loaded_at DESC, sales_1p DESC NULLS LAST, sales_3p DESC NULLS LAST
    ) = 1
"""

TAG_COMPARISON = f"""
    SELECT tld, tags, week_beginning, {FACT_TOTALS}
    FROM weekly_facts JOIN ({COMPARED_TAG_SETS}) USING (asin, tld)
    WHERE week_beginning IS NOT NULL GROUP BY tld, tags, week_beginning
"""
