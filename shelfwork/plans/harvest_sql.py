"""DuckDB SQL for the harvest reports that do not require HTML parsing."""

IMAGE_COPIES = """
    SELECT sha256(content) AS digest, octet_length(content) AS size_bytes, count(*) AS url_count,
           min(url) AS first_url, (count(*) - 1) * size_bytes AS saved_bytes
    FROM (
        FROM web_fetches WHERE http_status = 200
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
    )
    WHERE content IS NOT NULL GROUP BY digest, size_bytes
"""
