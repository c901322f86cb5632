"""DuckDB SQL equivalents of the tag sales queries."""

from shelfwork.plans.clients_sql import MARKETPLACES

FACT_TOTALS = """
    sum(sales_1p)::DECIMAL(28, 2) AS sales_1p, sum(sales_3p)::DECIMAL(28, 2) AS sales_3p, count(*) AS fact_count
"""

COMPARED_TAG_SETS = """
    SELECT asin, tld, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags
    FROM item_tags WHERE tag IN ('organic', 'bundle', 'premium') GROUP BY asin, tld
"""

_QUARTER_FACTS = "SELECT * FROM weekly_facts WHERE tld = 'com' AND week_beginning BETWEEN '2024-10-06' AND '2024-12-29'"

FACTS_WITH_ALL_TAGS = f"""
    {_QUARTER_FACTS}
    AND asin IN (SELECT asin FROM item_tags WHERE tld = 'com' AND tag = 'organic')
    AND asin IN (SELECT asin FROM item_tags WHERE tld = 'com' AND tag = 'bundle')
"""

FACTS_WITH_ANY_TAG = f"""
    {_QUARTER_FACTS} AND asin IN (SELECT asin FROM item_tags WHERE tld = 'com' AND tag IN ('organic', 'bundle'))
"""

TAG_COMPARISON = f"""
    SELECT tags, week_beginning, {FACT_TOTALS}
    FROM weekly_facts JOIN ({COMPARED_TAG_SETS}) USING (asin, tld)
    WHERE tld = 'com' AND week_beginning BETWEEN '2024-01-07' AND '2024-12-29'
    GROUP BY tags, week_beginning
"""

TAG_COMPARISON_PER_TAG = f"""
    SELECT tag, week_beginning, {FACT_TOTALS}
    FROM weekly_facts JOIN (SELECT DISTINCT asin, tld, tag FROM item_tags) USING (asin, tld)
    WHERE tld = 'com' AND tag IN ('organic', 'bundle', 'premium')
      AND week_beginning BETWEEN '2024-01-07' AND '2024-12-29'
    GROUP BY tag, week_beginning
"""

WEEKLY_SLICE = """
    SELECT * FROM weekly_facts
    WHERE tld = 'com' AND week_beginning BETWEEN '2024-07-07' AND '2024-09-29'
      AND asin IN (SELECT asin FROM pick_history)
"""

ITEMS_WITH_ALL_TAGS = """
    SELECT asin, tld FROM item_tags WHERE tag = 'organic' AND asin IS NOT NULL AND tld IS NOT NULL
    INTERSECT SELECT asin, tld FROM item_tags WHERE tag = 'bundle'
"""

TAG_VOCABULARY = """
    SELECT tag, count(DISTINCT asin) AS item_count, count(DISTINCT tld) AS marketplace_count
    FROM item_tags WHERE tag IS NOT NULL GROUP BY tag
"""

ITEM_TAG_SETS = """
    SELECT tld, asin, string_agg(DISTINCT tag, '|' ORDER BY tag) AS tags, count(DISTINCT tag) AS tag_count
    FROM item_tags WHERE asin IS NOT NULL AND tld IS NOT NULL AND tag IS NOT NULL GROUP BY tld, asin
"""

TAG_SALES_BY_WEEK = f"""
    SELECT tld, tag, week_beginning, {FACT_TOTALS}, count(DISTINCT asin) AS item_count
    FROM weekly_facts JOIN (SELECT DISTINCT asin, tld, tag FROM item_tags) USING (asin, tld)
    WHERE week_beginning IS NOT NULL AND tag IS NOT NULL
    GROUP BY tld, tag, week_beginning
"""

VALIDATE_REQUESTS = f"""
    SELECT DISTINCT request_id, 'tag' AS rule, tag AS value
    FROM (SELECT request_id, unnest(tags) AS tag FROM tag_requests) ANTI JOIN item_tags USING (tag)
    UNION ALL
    SELECT request_id, 'tld', tld FROM tag_requests WHERE tld IS NULL OR tld NOT IN {MARKETPLACES}
    UNION ALL
    SELECT request_id, 'date', wb FROM tag_requests
    WHERE try_cast(wb AS DATE) IS NULL OR wb LIKE '0000%'
       OR NOT regexp_full_match(wb, '[0-9]{{4}}-[0-9][0-9]?-[0-9][0-9]?')
"""

ANSWER_TAG_REQUESTS = f"""
    WITH valid AS (
        SELECT *, try_cast(wb AS DATE) AS last_date
        FROM tag_requests ANTI JOIN ({VALIDATE_REQUESTS}) USING (request_id) WHERE kind IN ('all', 'any')
    ),
    carried AS (SELECT asin, tld, list(tag) AS carried FROM item_tags WHERE tag IS NOT NULL GROUP BY asin, tld),
    matched AS (
        SELECT request_id, asin, sales_1p, sales_3p
        FROM valid JOIN carried USING (tld) JOIN weekly_facts USING (asin, tld)
        WHERE list_has_any(carried, tags) AND (kind = 'any' OR list_has_all(carried, tags))
          AND last_date - week_beginning BETWEEN 0 AND 7 * (coalesce(weeks, 1)::BIGINT - 1)
    )
    SELECT request_id, count(DISTINCT asin) AS item_count, count(asin) AS fact_count,
           sum(sales_1p)::DECIMAL(28, 2) AS sales_1p, sum(sales_3p)::DECIMAL(28, 2) AS sales_3p
    FROM valid LEFT JOIN matched USING (request_id) GROUP BY request_id
"""
