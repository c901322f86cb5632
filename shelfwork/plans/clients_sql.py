"""DuckDB SQL reference queries for the client account jobs."""

MARKETPLACES = "('com', 'couk', 'cojp', 'ca', 'es', 'it', 'fr', 'de', 'mx')"

ELIGIBLE_CLIENTS = f"""
    SELECT id, tld FROM client_accounts
    WHERE tld IN {MARKETPLACES} AND client_active = 1 AND internal_client <> 1 AND deleted_at IS NULL
      AND client_type_id <> 10 AND id NOT IN (527, 553, 555)
"""

CLIENT_ATTRIBUTE = "SELECT id, client_name FROM client_accounts WHERE id IN (SELECT client_id FROM catalog_entries)"

MARKETPLACE_ITEMS = """
    SELECT asin, client_id FROM catalog_entries JOIN client_accounts ON id = client_id
    WHERE tld = 'com' AND client_active = 1 AND internal_client <> 1 AND deleted_at IS NULL
"""

CLIENT_WEEKLY_SALES = f"""
    SELECT client_id, week_beginning, count(DISTINCT asin) AS item_count,
           sum(sales_1p)::DECIMAL(28, 2) AS sales_1p, sum(sales_3p)::DECIMAL(28, 2) AS sales_3p
    FROM (SELECT DISTINCT client_id, asin FROM catalog_entries)
    JOIN ({ELIGIBLE_CLIENTS}) ON id = client_id
    JOIN weekly_facts USING (asin, tld)
    WHERE week_beginning IS NOT NULL
    GROUP BY client_id, week_beginning
"""
