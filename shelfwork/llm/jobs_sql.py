"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = keep_id AS kept,
       text_sha256
FROM digests
"""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang,
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
               )) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, ahead[:size] AS words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + 3] FOR i IN range(1, len(words) + 1)]) AS ahead FROM pieces),
         range(1, 5) AS sizes(size)
    WHERE len(ahead) >= size
    GROUP BY ALL HAVING f >= 30
), worst_cuts AS (
    SELECT whole.lang, whole.words, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l, tail.f AS r,
           (2000000 * a::HUGEINT // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, words[low:high] AS words, max(f) AS longer
    FROM counts, range(1, 5) AS lows(low), range(1, 5) AS highs(high)
    WHERE low < high AND high <= len(counts.words) AND high - low + 1 < len(counts.words)
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM worst_cuts
JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
LEFT JOIN inside USING (lang, words)
WHERE 100 * coalesce(longer, 0) < 80 * a
QUALIFY rank <= 2000
"""
