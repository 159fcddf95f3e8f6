"""DuckDB reference queries for the jobs in :mod:`tripclock.llm.jobs` that can be expressed in SQL."""


def _lower_ascii(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _runs(table: str, key: str, pattern: str, size: int) -> str:
    """Return SQL for each word's one-based position (``place``) and the n-gram (``run``) of up to ``size`` words it starts."""
    return f"""(
        SELECT {key}, place, n_words, list(word) OVER (
            PARTITION BY {key}, text_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {size - 1} FOLLOWING) AS run
        FROM (SELECT {key}, text_no, len(words) AS n_words,
                     unnest(words) AS word, generate_subscripts(words, 1) AS place
              FROM (SELECT {key}, row_number() OVER () AS text_no,
                           regexp_extract_all({_lower_ascii("text")}, '{pattern}') AS words FROM {table})))"""


URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
    SELECT page_id, {_lower_ascii("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

_SHINGLE_WORD = r"[^\x20\x09-\x0D]+"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle FROM {_runs("documents", "doc_id", _SHINGLE_WORD, 3)}
    WHERE len(run) = least(n_words, 3)),
sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
        FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b WHERE 100 * shared >= 85 * (x.n + y.n - shared)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""

_PASSAGE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_HITS_SQL = f"""
WITH windows AS MATERIALIZED (
    SELECT item_id, len(run) AS size, array_to_string(run, ' ') AS passage
    FROM {_runs("benchmark", "item_id", _PASSAGE_WORD, 10)} WHERE len(run) = least(n_words, 10)),
runs AS MATERIALIZED (SELECT * FROM {_runs("documents", "doc_id", _PASSAGE_WORD, 10)}),
passages AS (
    SELECT doc_id, place, size, array_to_string(run[:size], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT size FROM windows) ON size <= len(run)),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
          FROM passages JOIN windows USING (size, passage))
    GROUP BY doc_id)
SELECT doc_id, coalesce(n_words, 0) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, coalesce(n_hit, 0) > 0 AS contaminated
FROM documents LEFT JOIN (SELECT DISTINCT doc_id, n_words FROM runs) USING (doc_id) LEFT JOIN hits USING (doc_id)"""

FILTER_ORDER_COUNTS_SQL = f"""
WITH RECURSIVE letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '{_SHINGLE_WORD}') AS words
    FROM documents),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts),
patterns AS (
    SELECT part, fails, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
    FROM judged LEFT JOIN labels USING (doc_id) GROUP BY ALL),
steps AS (
    SELECT *, filter_order[step] AS letter, contains(fails, letter) AS fails_here,
           translate(fails, left(filter_order, step - 1), '') <> fails AS is_gone,
           fails_here AND NOT is_gone AS goes_here
    FROM patterns, orders, (SELECT unnest(range(1, 6))::INTEGER AS step) WHERE length(filter_order) = 5),
counts AS (
    SELECT part, filter_order, step, letter,
           sum(if(fails_here OR is_gone, 0, n))::BIGINT AS kept, sum(if(goes_here, n, 0))::BIGINT AS removed,
           sum(if(fails_here AND is_gone, n, 0))::BIGINT AS redundant,
           sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
           sum(if(goes_here, good, 0))::BIGINT AS good_lost, sum(if(goes_here, toxic, 0))::BIGINT AS toxic_lost
    FROM steps GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts"""
