"""DuckDB SQL equivalents of the refresh job reports."""

from shelfwork.plans.loading_sql import UPSERT_SUPPLIED_COLUMNS, fact_records_sql
from shelfwork.plans.priority_sql import ascii_lower
from shelfwork.streaming.sales_sql import LATEST_FACTS

REVIEW_FOLLOW_UP = f"""
    WITH handed_out AS (
        SELECT client_id, asin, min(batch_date) AS batch_date FROM pick_history
        WHERE client_id IS NOT NULL AND asin IS NOT NULL GROUP BY ALL
    ), items AS (
        SELECT batch_date, client_id, asin, sum(sales) AS sales,
               CASE WHEN count(listed) = 0 THEN 'gone'
                    WHEN bool_or({ascii_lower("status")} LIKE '%need%review%') THEN 'open' ELSE 'reviewed' END AS state
        FROM handed_out
        LEFT JOIN (SELECT *, true AS listed FROM ({UPSERT_SUPPLIED_COLUMNS})) USING (client_id, asin)
        LEFT JOIN entry_sales USING (catalog_key)
        GROUP BY batch_date, client_id, asin
    )
    SELECT batch_date, client_id, count(*) FILTER (state = 'reviewed') AS reviewed_count,
           count(*) FILTER (state = 'open') AS open_count, count(*) FILTER (state = 'gone') AS gone_count,
           coalesce(sum(sales) FILTER (state = 'reviewed'), 0)::DECIMAL(28, 2) AS reviewed_sales,
           coalesce(sum(sales) FILTER (state = 'open'), 0)::DECIMAL(28, 2) AS open_sales
    FROM items GROUP BY batch_date, client_id
"""

WEEKLY_FACT_REFRESH = f"""
    WITH stored AS ({LATEST_FACTS}), batch AS (
        FROM ({fact_records_sql("facts", ",", 1, True)} UNION ALL {fact_records_sql("facts_piped", "|", 2, False)})
        WHERE good AND asin IS NOT NULL AND tld IS NOT NULL AND week_beginning IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY asin, tld, week_beginning ORDER BY arrived_at DESC, file_name DESC, line_no DESC
        ) = 1
    ), merged AS (
        SELECT asin, tld, week_beginning, if(good, batch.sales_1p, stored.sales_1p) AS direct,
               if(good, batch.sales_3p, stored.sales_3p) AS resold,
               coalesce(stored.sales_1p, 0) + coalesce(stored.sales_3p, 0) AS earlier
        FROM stored FULL JOIN batch USING (asin, tld, week_beginning)
    )
    SELECT tld, tag, week_beginning, sum(direct)::DECIMAL(28, 2) AS sales_1p, sum(resold)::DECIMAL(28, 2) AS sales_3p,
           count(*) AS item_count,
           (coalesce(sum(direct), 0) + coalesce(sum(resold), 0) - sum(earlier))::DECIMAL(28, 2) AS sales_change
    FROM merged JOIN (SELECT DISTINCT asin, tld, tag FROM item_tags WHERE tag IS NOT NULL) USING (asin, tld)
    GROUP BY tld, tag, week_beginning
"""
