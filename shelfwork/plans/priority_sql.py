"""DuckDB SQL equivalents of the review jobs."""

from shelfwork.plans.text_sql import AMOUNT_PATTERN, INTEGER_PATTERN

ACTIVE_CLIENTS = """
    SELECT DISTINCT client_id FROM client_roster
    WHERE status IN ('Active', 'Active - Review First') AND client_id IS NOT NULL
"""


def ascii_lower(column: str) -> str:
    """Build a SQL expression that lowercases only the ASCII letters in a column."""
    return f"translate({column}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def candidates_sql(scope: str = ACTIVE_CLIENTS, loaded_before: str = "infinity") -> str:
    """Build a query for the review candidates of the clients in `scope`."""
    return f"""
        SELECT client_id, status AS track_item, asin, coalesce(sum(sales), 0)::DECIMAL(28, 2) AS total_sales
        FROM catalog_entries
        LEFT JOIN (FROM entry_sales WHERE loaded_at < TIMESTAMP '{loaded_before}') USING (catalog_key)
        WHERE client_id IN ({scope}) AND {ascii_lower("status")} LIKE '%need%review%'
        GROUP BY client_id, status, asin
        HAVING total_sales > 0
            OR {ascii_lower("status")} = 'needs review - sales report'
            OR {ascii_lower("status")} LIKE '%vendor%central%'
    """


def running_totals_sql(candidates: str, history: str = "FROM pick_history") -> str:
    """Build a query for the candidates not in `history`, with own-item flags and running totals per client."""
    return f"""
        SELECT client_id, track_item, asin, coalesce(total_sales, 0)::DECIMAL(28, 2) AS amount,
               CASE WHEN regexp_matches({ascii_lower("track_item")}, 'sales report|vendor central')
                    THEN 'OWN ITEM' ELSE '' END AS vc_status,
               sum(coalesce(total_sales, 0)) OVER (
                   PARTITION BY client_id
                   ORDER BY total_sales DESC NULLS LAST, asin NULLS LAST, track_item NULLS LAST
                   ROWS UNBOUNDED PRECEDING
               )::DECIMAL(28, 2) AS running,
               sum(coalesce(total_sales, 0)) OVER (PARTITION BY client_id)::DECIMAL(28, 2) AS client_total
        FROM ({candidates}) ANTI JOIN ({history}) USING (client_id, asin)
    """


def picks(candidates: str, history: str = "FROM pick_history") -> str:
    """Build a query that selects picks from `candidates` using a 95% sales share threshold."""
    return f"""
        SELECT client_id, asin, amount AS total_sales, vc_status FROM ({running_totals_sql(candidates, history)})
        WHERE running <= round(client_total * 0.95, 2) OR vc_status = 'OWN ITEM'
    """


REVIEW_CANDIDATES = candidates_sql()

CATALOG_SALES = """
    SELECT * FROM catalog_entries LEFT JOIN (
        SELECT catalog_key, sum(sales)::DECIMAL(28, 2) AS sales, count(*) AS sale_count, max(sale_date) AS last_sale
        FROM entry_sales GROUP BY catalog_key
    ) USING (catalog_key)
"""

OPEN_CANDIDATES = f"""
    SELECT client_id, track_item, asin, amount AS total_sales, vc_status FROM ({running_totals_sql(REVIEW_CANDIDATES)})
"""

PRIORITY_ITEMS = picks(REVIEW_CANDIDATES)

PRIORITY_ITEMS_SCOPED = picks(
    candidates_sql(
        "SELECT id FROM client_accounts WHERE tld = 'com' AND internal_client IS DISTINCT FROM 1"
    )
)

PRIORITY_MONTHLY_RUNS = f"""
    WITH december AS ({picks(candidates_sql(loaded_before="2024-12-01"))}),
    until_january AS (FROM pick_history UNION ALL BY NAME FROM december),
    january AS ({picks(candidates_sql(loaded_before="2025-01-01"), "FROM until_january")}),
    until_february AS (FROM until_january UNION ALL BY NAME FROM january),
    february AS ({picks(candidates_sql(loaded_before="2025-02-01"), "FROM until_february")})
    SELECT DATE '2024-12-01' AS run_date, * FROM december
    UNION ALL SELECT DATE '2025-01-01', * FROM january
    UNION ALL SELECT DATE '2025-02-01', * FROM february
"""

RANK_CLIENTS = f"""
    SELECT client_id, sum(total_sales)::DECIMAL(28, 2) AS potential_sales, count(*) AS item_count,
           row_number() OVER (
               ORDER BY (sum(total_sales) * 100)::HUGEINT * 1000000000000000 // count(*) DESC, client_id
           )::INT AS priority_rank
    FROM ({PRIORITY_ITEMS}) GROUP BY client_id
"""

PRIORITY_TRACKER = f"""
    SELECT '01/06/2025' AS date_assigned, client_id, potential_sales, priority_rank, item_count,
           priority_rank + 1 + (SELECT count(*) FROM tracker_sheet WHERE date_assigned <> '') AS line_no
    FROM ({RANK_CLIENTS})
"""

SCAN_RECORDS = f"""
    WITH cells AS (
        SELECT sheet_row, client_id,
               nullif(trim(date_assigned, ' '), '') AS day, nullif(trim(potential_sales, ' '), '') AS sales,
               nullif(trim(priority_rank, ' '), '') AS place, nullif(trim(item_count, ' '), '') AS items
        FROM tracker_sheet
    )
    SELECT sheet_row,
           CASE WHEN regexp_full_match(day, '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}') AND day NOT LIKE '%/0000'
                THEN try_strptime(day, '%m/%d/%Y')::DATE END AS date_assigned,
           client_id,
           CASE WHEN regexp_full_match(sales, {AMOUNT_PATTERN}) THEN sales::DECIMAL(18, 2) END AS potential_sales,
           CASE WHEN regexp_full_match(place, {INTEGER_PATTERN}) THEN place::BIGINT END AS priority_rank,
           CASE WHEN regexp_full_match(items, {INTEGER_PATTERN}) THEN items::BIGINT END AS item_count,
           (day IS NOT NULL AND date_assigned IS NULL)::INT + (sales IS NOT NULL AND potential_sales IS NULL)::INT
               + (place IS NOT NULL AND priority_rank IS NULL)::INT
               + (items IS NOT NULL AND item_count IS NULL)::INT AS bad_cells
    FROM cells WHERE coalesce(day, sales, place, items, client_id::VARCHAR) IS NOT NULL
"""
