"""DuckDB SQL equivalents of selected ``queries``, run against the same tables for comparison."""

# All columns of ``quality_rules`` except the verdict and the distance.
QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
runs AS (
    SELECT doc_id, place, [word, lead(word) OVER own, lead(word, 2) OVER own] AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
),
repeated AS (
    SELECT doc_id, count(DISTINCT place + shift) AS words
    FROM (SELECT * FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(3) AS shifts(shift)
    GROUP BY doc_id
)
SELECT doc_id,
       len(split.words) AS n_words,
       coalesce(length(array_to_string(split.words, '')), 0) AS word_chars,
       n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated.words, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, NULL AS item_id, text FROM documents
          UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark)
),
windows AS (
    SELECT item_id, size,
           unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
    FROM (SELECT *, least(len(words), 10) AS size
          FROM split WHERE doc_id IS NULL AND len(words) > 0)
),
hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
    FROM (SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
                 unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS run
          FROM split, (SELECT DISTINCT size FROM windows)
          WHERE doc_id IS NOT NULL)
    JOIN windows USING (run)
),
found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(found.n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       found.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
"""

ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY html) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM payloads
"""
