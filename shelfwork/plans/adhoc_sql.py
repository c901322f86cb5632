"""DuckDB SQL reference queries for the default ad-hoc reports."""

MONTHLY_MARKETPLACE_SALES = """
    SELECT tld, date_trunc('month', sale_date)::DATE AS month, count(*) AS sale_count,
           count(DISTINCT client_id) AS client_count, sum(sales)::DECIMAL(28, 2) AS total_sales
    FROM entry_sales JOIN catalog_entries USING (catalog_key) JOIN client_accounts ON id = client_id
    WHERE sale_date >= '2024-04-01' GROUP BY ALL
"""

VALUE_COUNTS = """
    SELECT 1 AS statement_no, status AS label, count(*) AS row_count FROM catalog_entries GROUP BY status
    UNION ALL SELECT 2, tld, count(*) FROM weekly_facts GROUP BY tld
    UNION ALL SELECT 4, tag, count(*) FROM item_tags GROUP BY tag
"""

STRONG_RECENT_WEEKS = """
    SELECT asin, tld, week_beginning, (sales_1p::DECIMAL(19, 2) + sales_3p)::DECIMAL(19, 2) AS total_sales
    FROM weekly_facts WHERE tld IN ('com', 'de') AND sales_1p > 100 AND week_beginning >= '2024-07-01'
"""

STEADY_SELLERS = """
    SELECT catalog_key, count(*) AS sale_count, sum(sales)::DECIMAL(28, 2) AS total_sales, max(sale_date) AS last_sale
    FROM entry_sales WHERE sales > 0 GROUP BY catalog_key HAVING sale_count >= 5 AND total_sales > 500
"""

LARGEST_SALES = """
    SELECT * FROM entry_sales
    ORDER BY sales DESC NULLS LAST, catalog_key NULLS LAST, sale_date NULLS LAST, loaded_at LIMIT 1000
"""
