"""DuckDB SQL for the share cutoff. The sketch-based estimates have no exact SQL equivalent."""

SHARE_CUTOFF = """
    WITH items AS (
        SELECT client_id, sum(sales)::DECIMAL(28, 2) AS level FROM catalog_entries JOIN entry_sales USING (catalog_key)
        WHERE client_id IS NOT NULL AND asin IS NOT NULL GROUP BY client_id, asin HAVING level > 0
    ),
    covering AS (
        SELECT *, 100 * sum(level) OVER (PARTITION BY client_id ORDER BY level DESC)
                  >= 95 * sum(level) OVER (PARTITION BY client_id) AS covers
        FROM items
    )
    SELECT client_id, count(*) AS item_count, sum(level)::DECIMAL(28, 2) AS total_sales,
           max(level) FILTER (covers) AS cutoff
    FROM covering GROUP BY client_id
"""
