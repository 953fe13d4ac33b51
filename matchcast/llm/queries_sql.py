"""DuckDB reference implementations of two corpus queries, without sketches or indexes."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, source, line, line_no,
           trim(line, concat(' ', chr(9), chr(11), chr(12), chr(13))) AS bare
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts
          FROM documents WHERE text <> ''),
         unnest(parts) WITH ORDINALITY AS part(line, line_no)
), shared AS (
    SELECT bare FROM lines WHERE bare <> '' GROUP BY bare HAVING count(DISTINCT source) >= 10
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(shared.bare) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (shared.bare IS NULL), '')
               AS text
    FROM lines LEFT JOIN shared ON lines.bare = shared.bare
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed,
       coalesce(cleaned.text, documents.text) AS text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(first, first + width)) AS word
          FROM runs JOIN windows USING (phrase, width))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""
