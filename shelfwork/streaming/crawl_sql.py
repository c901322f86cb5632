"""DuckDB SQL for the expected output of the crawl monitor once all fetches are processed."""

from shelfwork.plans.crawl_sql import HOST

FETCH_ERRORS = f"""
    SELECT {HOST} AS host, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
           count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures,
           count(*) FILTER (http_status = 504) AS timeouts
    FROM web_fetches GROUP BY ALL
"""
