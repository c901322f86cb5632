"""DuckDB SQL for the output tables of the loading jobs."""

from shelfwork.plans.priority_sql import ascii_lower
from shelfwork.plans.text_sql import AMOUNT_PATTERN, CSV_LINES, INTEGER_PATTERN


def fact_records_sql(
    feed: str, delimiter: str, header_lines: int, check_column_count: bool
) -> str:
    """Build a query that parses a weekly facts feed into typed records; `good` flags the valid ones."""
    return f"""
        SELECT file_name, line_no, arrived_at, f[1] AS asin, f[2] AS tld,
               CASE WHEN regexp_full_match(f[3], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND f[3] NOT LIKE '0000%'
                    THEN try_cast(f[3] AS DATE) END AS week_beginning,
               CASE WHEN regexp_full_match(f[4], {AMOUNT_PATTERN}) THEN try_cast(f[4] AS DECIMAL(18, 2)) END AS sales_1p,
               CASE WHEN regexp_full_match(f[5], {AMOUNT_PATTERN}) THEN try_cast(f[5] AS DECIMAL(18, 2)) END AS sales_3p,
               (len(f) = 5 OR NOT {check_column_count}) AND (f[3] IS NULL) = (week_beginning IS NULL)
                   AND (f[4] IS NULL) = (sales_1p IS NULL) AND (f[5] IS NULL) = (sales_3p IS NULL) AS good
        FROM (
            SELECT *, [nullif(field, '') FOR field IN string_split(line, '{delimiter}')] AS f
            FROM staged_lines WHERE feed = '{feed}' AND line_no > {header_lines} AND line <> ''
        )
    """


_KEY = "asin, tld, week_beginning"
_FACT = f"{_KEY}, sales_1p, sales_3p"
_BATCH = f"""
    SELECT *, asin IS NULL OR tld IS NULL OR week_beginning IS NULL AS keyless,
           row_number() OVER (PARTITION BY {_KEY} ORDER BY arrived_at, file_name, line_no) AS place,
           count(*) OVER (PARTITION BY {_KEY}) AS versions
    FROM ({fact_records_sql("facts", ",", 1, True)}) WHERE good
"""

INSERT_KEEP_EXISTING = f"""
    SELECT {_FACT} FROM weekly_facts
    UNION ALL
    SELECT {_FACT} FROM ({_BATCH}) ANTI JOIN weekly_facts USING ({_KEY}) WHERE keyless OR place = 1
"""

UPSERT_OVERWRITE = f"""
    WITH winners AS (FROM ({_BATCH}) WHERE keyless OR place = versions)
    SELECT {_FACT} FROM weekly_facts ANTI JOIN winners USING ({_KEY})
    UNION ALL
    SELECT {_FACT} FROM winners LEFT JOIN (SELECT {_KEY} FROM weekly_facts) USING ({_KEY})
"""

_UPLOADS = f"""
    lines AS (FROM ({CSV_LINES}) WHERE feed = 'uploads'),
    headers AS (
        SELECT file_name, [
            coalesce(replace(lower(name[1] || regexp_replace(name[2:], '([A-Z])', '_\\1', 'g')), '__', '_'), '')
            FOR name IN fields
        ] AS names
        FROM lines WHERE line_no = 1
    ),
    cells AS (
        SELECT *, line_no > 1 AND line <> '' AS is_record,
               fields[list_position(names, 'catalog_key')] AS key_text,
               fields[list_position(names, 'client_id')] AS client_text
        FROM lines LEFT JOIN headers USING (file_name)
    ),
    verdicts AS (
        SELECT file_name, array_to_string(names, ',') AS column_names, count(*) FILTER (is_record) AS row_count,
               CASE WHEN names IS NULL OR NOT list_has_all(['catalog_key', 'client_id', 'asin', 'status'], names)
                        THEN 'unknown_column'
                    WHEN list_unique(names) < len(names) THEN 'repeated_column'
                    WHEN bool_or(is_record AND len(fields) IS DISTINCT FROM len(names)) THEN 'ragged'
                    WHEN bool_or(is_record AND NOT regexp_full_match(key_text, {INTEGER_PATTERN}))
                        OR bool_or(is_record AND NOT regexp_full_match(client_text, {INTEGER_PATTERN})) THEN 'bad_value'
                    ELSE 'ok' END AS verdict
        FROM cells GROUP BY file_name, names
    ),
    uploaded AS (
        SELECT try_cast(key_text AS BIGINT) AS catalog_key, try_cast(client_text AS BIGINT) AS client_id,
               fields[list_position(names, 'asin')] AS asin, fields[list_position(names, 'status')] AS status,
               names, row_number() OVER (ORDER BY arrived_at, file_name, line_no) AS turn
        FROM cells JOIN verdicts USING (file_name) WHERE is_record AND verdict = 'ok'
    )
"""

CONFORM_TO_TABLE = f"WITH {_UPLOADS} SELECT * FROM verdicts"

INSERT_ROWS = f"""
    WITH {_UPLOADS} SELECT * FROM catalog_entries UNION ALL SELECT catalog_key, client_id, asin, status FROM uploaded
"""

UPSERT_SUPPLIED_COLUMNS = f"""
    WITH {_UPLOADS},
    changes AS (
        SELECT catalog_key,
               list(client_id ORDER BY turn) FILTER ('client_id' IN names) AS client_ids,
               list(asin ORDER BY turn) FILTER ('asin' IN names) AS asins,
               list(status ORDER BY turn) FILTER ('status' IN names) AS statuses
        FROM uploaded WHERE catalog_key IS NOT NULL GROUP BY catalog_key
    )
    SELECT catalog_key, coalesce(client_ids, [client_id])[-1] AS client_id, coalesce(asins, [asin])[-1] AS asin,
           coalesce(statuses, [status])[-1] AS status
    FROM catalog_entries FULL JOIN changes USING (catalog_key)
    UNION ALL
    SELECT catalog_key, client_id, asin, status FROM uploaded WHERE catalog_key IS NULL
"""

WORKING_CATALOG = f"""
    SELECT catalog_key, client_id, asin,
           if(handed_out AND {ascii_lower("status")} LIKE '%need%review%', 'Assigned', status) AS status
    FROM catalog_entries
    LEFT JOIN (SELECT DISTINCT client_id, asin, true AS handed_out FROM pick_history) USING (client_id, asin)
    LEFT JOIN client_accounts ON id = client_id
    WHERE deleted_at IS NULL AND status IS DISTINCT FROM 'Discontinued'
"""

CLIENT_CATALOG_ROWS = "SELECT * FROM catalog_entries WHERE client_id IS NOT NULL"
