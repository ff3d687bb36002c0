"""What some corpus jobs return, stated as plain DuckDB SQL over the input tables.

The statements compare everything with everything, so they suit small tables only. They share no
code with the jobs, and the tests hold one against the other. Ids must be unique and not null.
"""

URL_VERDICTS_SQL = """
WITH rules (verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'),
           ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'),
           ('block', 'com', '/de/')
),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

SHINGLE_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^ \t-\r]+'
           ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words
    FROM texts
),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle
    FROM placed
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n_words
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached (doc_id, node) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON node = source
)
SELECT doc_id,
       (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(node) AS component_id
FROM reached
GROUP BY doc_id
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS (
    SELECT a.vec_id AS source, b.vec_id AS target
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached (vec_id, node) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT vec_id, target FROM reached JOIN links ON node = source
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE source = vec_id) AS n_links,
       min(node) AS component_id,
       vec_id = min(node) AS kept
FROM reached
GROUP BY vec_id
"""

WORD_OCCURRENCES_SQL = r"""
SELECT doc_id,
       unnest(regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[a-z\x{C0}-\x{FF}]+'
       )) AS word
FROM documents
"""

# For any statement that gives the occurrences of words.
VARIANT_GROUPS_SQL = """
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM ({occurrences})
    WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
),
shortened AS MATERIALIZED (
    SELECT word, n, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT *, unnest(range(length(word))) AS place FROM words)
),
near (word, other, other_n) AS (
    SELECT a.word, b.word, b.n FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT a.word, b.word, b.n FROM shortened a JOIN words b ON a.rest = b.word
    UNION SELECT b.word, a.word, a.n FROM shortened a JOIN words b ON a.rest = b.word
),
forms AS MATERIALIZED (
    SELECT word, n, count(other) AS n_near,
           first(other ORDER BY other_n DESC, other) FILTER (other_n >= 2 * n) AS form,
           max(other_n) FILTER (other_n >= 2 * n) AS form_n
    FROM words LEFT JOIN near USING (word) GROUP BY word, n
),
followed (word, root, onward) AS (
    SELECT word, word, form FROM forms
    UNION ALL
    SELECT followed.word, forms.word, form FROM followed JOIN forms ON onward = forms.word
)
SELECT word, form, root, n, n_near, form_n
FROM forms JOIN followed USING (word) WHERE onward IS NULL
"""

SPELLING_GROUPS_SQL = VARIANT_GROUPS_SQL.format(occurrences=WORD_OCCURRENCES_SQL)

_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP_SQL = f"""
WITH texts AS MATERIALIZED (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(10, len(words)) AS width FROM benchmark),
windows AS (
    SELECT item_id, width, words[place + 1 : place + width] AS run
    FROM (SELECT *, unnest(range(len(words) - width + 1)) AS place FROM items WHERE width > 0)
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, word, list(word) OVER ten AS following
    FROM placed
    WINDOW ten AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM ahead JOIN windows ON word = run[1] AND following[1 : width] = run
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

BENCHMARK_MATCHES_SQL = f"""
WITH counts AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY doc_id, term
),
corpus AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM counts),
gains AS (
    SELECT doc_id, term, count(*) OVER (PARTITION BY term) AS df,
           floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT AS weight,
           100 - 75 + (75 * n * documents) // terms AS m,
           weight * ((1000000000 * tf) // (1000 * tf + 8 * m)) AS gain
    FROM counts, corpus
),
scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark) JOIN gains USING (term)
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores QUALIFY rank <= 10
"""
