"""Brute-force DuckDB SQL reference implementations of reports, used by the tests."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATES = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all({_LOWER}, '[^\x20\x09-\x0D]+') AS w FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS number, trim(line, E' \t\r') AS bare
    FROM (SELECT *, string_split(text, E'\n') AS parts FROM documents)
), sites AS (
    SELECT source, count(*) AS site_pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, number, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, bare) AS pages,
           bare <> '' AND pages >= 3 AND 100 * pages > site_pages AS removed
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
       if(count(line) > 0, coalesce(string_agg(line, E'\n' ORDER BY number) FILTER (NOT removed), ''), NULL) AS text
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id, source
"""

_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {_WORDS} AS w FROM documents
), windows AS (
    SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM (SELECT item_id, {_WORDS} AS w, least(len(w), 13) AS n FROM benchmark) WHERE n > 0
), passages AS (
    SELECT doc_id, unnest(range(1, len(w) - n + 2)) AS first,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM docs, (SELECT DISTINCT n FROM windows)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + n)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       coalesce(20 * n_hit >= len(w), false) AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
