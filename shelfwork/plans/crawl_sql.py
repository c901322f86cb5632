"""DuckDB SQL reference queries for the fetch log jobs that do not parse HTML."""

HOST = r"nullif(lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^:/?#]*)', 1)), '')"

EXPAND_SEEDS = """
    WITH seeds AS (SELECT DISTINCT list_name, line AS seed FROM crawl_lists WHERE line <> '')
    SELECT 'search' AS kind, seed, seq::INT AS seq,
           'https://search.example/?query=' || replace(seed, ' ', '_') || '&page=' || seq AS url
    FROM (SELECT seed, unnest(range(1, 100)) AS seq FROM seeds WHERE list_name = 'search_terms')
    UNION ALL
    SELECT 'index', seed, seq, seed || 'index.php?title=Special%3ACategories&from=' || ['character', 'gallery'][seq]
    FROM (SELECT seed, unnest([1, 2]) AS seq FROM seeds WHERE list_name = 'known_sites')
"""

FILTER_PAGES = f"""
    SELECT * FROM (SELECT fetch_id, url, {HOST} AS host FROM web_fetches WHERE NOT contains(url, 'marketeval'))
    WHERE EXISTS (
        FROM crawl_lists
        WHERE list_name = 'allowed_domains' AND line <> '' AND ends_with('.' || host, '.' || lower(line))
    )
"""

LOOKUP_PAGES = """
    WITH wanted AS (
        SELECT url FROM web_fetches
        UNION
        SELECT line FROM crawl_lists
        WHERE list_name IN ('sprite_starts', 'vehicle_starts', 'property_starts') AND line <> ''
    ),
    copies AS (
        FROM web_fetches WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
    SELECT url, fetch_id IS NOT NULL AS found, coalesce(attempts, 0) AS attempts, fetch_id,
           coalesce(octet_length(content), strlen(html)) AS body_bytes
    FROM wanted
    LEFT JOIN copies USING (url)
    LEFT JOIN (SELECT url, count(*) AS attempts FROM web_fetches GROUP BY url) USING (url)
"""

START_PAGES = f"""
    WITH wanted AS (
        SELECT url FROM ({EXPAND_SEEDS}) WHERE kind = 'index'
        UNION
        SELECT line FROM crawl_lists
        WHERE list_name IN ('sprite_starts', 'vehicle_starts', 'property_starts') AND line <> ''
    )
    SELECT url, fetch_id IS NOT NULL AS found, fetch_id, html
    FROM wanted LEFT JOIN (FROM web_fetches WHERE http_status = 200) USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""
