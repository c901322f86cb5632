"""DuckDB SQL equivalents of the review planning reports."""

from shelfwork.plans.priority_sql import (
    ACTIVE_CLIENTS,
    PRIORITY_ITEMS,
    REVIEW_CANDIDATES,
    running_totals_sql,
    ascii_lower,
)

RUNNING_SALES = f"""
    SELECT client_id, track_item, asin, amount AS total_sales,
           row_number() OVER (ORDER BY client_id, amount DESC, asin NULLS LAST, track_item) AS position,
           running AS running_sales, round(client_total * 0.95, 2)::DECIMAL(28, 2) AS threshold
    FROM ({running_totals_sql(REVIEW_CANDIDATES, history="FROM pick_history WHERE false")})
"""

SHARE_SENSITIVITY = f"""
    WITH by_share AS (SELECT *, unnest([50, 80, 90, 95, 99]) AS share_percent FROM ({running_totals_sql(REVIEW_CANDIDATES)})),
    tested AS (
        SELECT *, vc_status = 'OWN ITEM' AS own,
               own OR running <= round(client_total * (share_percent * 0.01)::DECIMAL(3, 2), 2) AS picked
        FROM by_share
    )
    SELECT share_percent, client_id, count(*) FILTER (picked) AS pick_count, count(*) FILTER (own) AS own_count,
           coalesce(sum(amount) FILTER (picked), 0)::DECIMAL(28, 2) AS picked_sales
    FROM tested GROUP BY ALL
"""

REVIEW_BACKLOG = f"""
    WITH staged AS (
        SELECT client_id, total_sales AS amount, 'earlier' AS stage
        FROM ({REVIEW_CANDIDATES}) SEMI JOIN pick_history USING (client_id, asin)
        UNION ALL
        SELECT client_id, amount,
               if(running <= round(client_total * 0.95, 2) OR vc_status = 'OWN ITEM', 'picked', 'waiting')
        FROM ({running_totals_sql(REVIEW_CANDIDATES)})
    )
    SELECT client_id,
           count(*) FILTER (stage = 'earlier') AS earlier_count,
           count(*) FILTER (stage = 'picked') AS picked_count,
           count(*) FILTER (stage = 'waiting') AS waiting_count,
           sum(if(stage = 'earlier', amount, 0))::DECIMAL(28, 2) AS earlier_sales,
           sum(if(stage = 'picked', amount, 0))::DECIMAL(28, 2) AS picked_sales,
           sum(if(stage = 'waiting', amount, 0))::DECIMAL(28, 2) AS waiting_sales
    FROM staged GROUP BY client_id
"""

PICKS_BY_TAG = f"""
    SELECT tld, tag, count(*) AS pick_count, count(DISTINCT client_id) AS client_count,
           sum(total_sales)::DECIMAL(28, 2) AS picked_sales
    FROM ({PRIORITY_ITEMS})
    JOIN client_accounts ON id = client_id
    LEFT JOIN (SELECT DISTINCT asin, tld, tag FROM item_tags WHERE tag IS NOT NULL) USING (asin, tld)
    WHERE tld IS NOT NULL
    GROUP BY tld, tag
"""

FALLBACK_REVIEW_ITEMS = f"""
    WITH pool AS (
        SELECT DISTINCT client_id, asin FROM catalog_entries ANTI JOIN ({REVIEW_CANDIDATES}) USING (client_id)
        WHERE client_id IN ({ACTIVE_CLIENTS}) AND asin IS NOT NULL AND {ascii_lower("status")} LIKE '%need%review%'
    )
    SELECT client_id, asin, count(*) OVER (PARTITION BY client_id) AS pool_size
    FROM pool QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY asin) <= 500
"""

TOP_SHARE_BY_MARKETPLACE = """
    WITH items AS (
        SELECT tld, asin, sum(coalesce(sales_1p, 0) + coalesce(sales_3p, 0))::DECIMAL(28, 2) AS total_sales
        FROM weekly_facts WHERE asin IS NOT NULL AND tld IS NOT NULL GROUP BY ALL
    )
    SELECT *, row_number() OVER ranked AS position, (sum(total_sales) OVER ranked)::DECIMAL(28, 2) AS running_sales
    FROM items
    WINDOW ranked AS (PARTITION BY tld ORDER BY total_sales DESC, asin ROWS UNBOUNDED PRECEDING)
    QUALIFY running_sales <= round((sum(total_sales) OVER (PARTITION BY tld))::DECIMAL(28, 2) * 0.95, 2)
"""
