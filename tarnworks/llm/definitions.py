"""DuckDB reference queries that tests use to check the training-data jobs, where SQL can express their output."""

_ASCII_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# Bitwise CRC-32 of the ASCII string ``digits``, using the standard reflected polynomial.
_CRC32 = f"""
    xor(list_reduce(
            [((ord(digits[bit // 8 + 1]) >> (bit % 8)) & 1)::BIGINT FOR bit IN range(8 * len(digits))],
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * {0xEDB88320}),
            {0xFFFFFFFF}::BIGINT),
        {0xFFFFFFFF})
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, row_number() OVER () AS line,
           regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS width
    FROM benchmark
), windows AS (
    SELECT item_id, width,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
), placed_words AS (
    SELECT line, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts
), runs AS (
    SELECT line, start,
           list(word) OVER (PARTITION BY line ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed_words
), passages AS (
    SELECT line, start, array_to_string(run[1:width], ' ') AS passage
    FROM runs JOIN (SELECT DISTINCT width FROM windows) ON len(run) >= width
), hits AS (
    SELECT line, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (SELECT line, item_id, unnest(range(start, start + width)) AS word FROM passages JOIN windows USING (passage))
    GROUP BY line
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.line IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (line)
"""

URL_FILTER_VERDICTS = r"""
WITH rules (host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'),
           ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id, row_number() OVER () AS line,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(rule) DESC) = 1
"""

WORD_COUNT_SCORES = rf"""
WITH texts AS MATERIALIZED (
    SELECT doc_id, text, row_number() OVER () AS line, {_CRC32} % 7 = 2 AS held_out
    FROM (SELECT doc_id, text, doc_id::VARCHAR AS digits FROM documents)
), tokens AS MATERIALIZED (
    SELECT doc_id, line, held_out,
           unnest(list_append(regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(uses), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
       sum(log10((coalesce(uses, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY line, doc_id, held_out, train_tokens
"""

SIMILAR_DOCUMENT_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_ASCII_LOWER}, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed_words AS (
    SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text) AS shingle
    FROM placed_words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(length - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY ALL)
    JOIN sizes of_a ON a = of_a.doc_id JOIN sizes of_b ON b = of_b.doc_id
    WHERE 100 * shared >= 90 * (of_a.size + of_b.size - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
), classes AS (
    SELECT doc_id, min(doc_id) OVER (PARTITION BY members) AS first_copy
    FROM (SELECT doc_id, list(shingle ORDER BY shingle) AS members FROM shingles GROUP BY doc_id)
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, coalesce(first_copy, doc_id) AS class_id
FROM sizes JOIN reachable USING (doc_id) LEFT JOIN classes USING (doc_id) GROUP BY ALL
"""

_TERMS = rf"unnest(regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_SEARCH = f"""
WITH postings AS MATERIALIZED (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL
), lengths AS MATERIALIZED (
    SELECT doc_id, sum(tf) AS length FROM postings GROUP BY doc_id
), factors AS (
    SELECT doc_id, 10 + 90 * length * count(*) OVER () // sum(length) OVER () AS factor FROM lengths
), weights AS (
    SELECT term, floor(1000 * ln((2 * (SELECT count(*) FROM lengths) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings GROUP BY term
), scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 8 * factor)))::BIGINT AS score
    FROM (SELECT DISTINCT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN factors USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

FREQUENT_PHRASES = rf"""
WITH clauses AS (
    SELECT lang, regexp_extract_all(clause, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_ASCII_LOWER}, '[.,;:!?\x0A-\x0D]')) AS clause FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS words
          FROM clauses, range(1, 5) AS widths(width))
    GROUP BY ALL
), candidates AS MATERIALIZED (
    SELECT lang, words, f AS a FROM counts WHERE len(words) >= 2 AND f >= 30
), covers AS (
    SELECT lang, words[start:start + width - 1] AS words, max(a) AS longer
    FROM candidates, range(1, 4) AS starts(start), range(2, 4) AS widths(width)
    WHERE width < len(candidates.words) AND start + width - 1 <= len(candidates.words) GROUP BY ALL
), scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, a, head.f AS l, tail.f AS r,
           (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS cut
          FROM candidates LEFT JOIN covers USING (lang, words) WHERE 100 * coalesce(longer, 0) < 80 * a) cuts
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:cut]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
