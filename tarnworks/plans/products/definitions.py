"""DuckDB SQL reference queries for the expected output of the matching jobs with the offline models."""


def tokenize_sql(text_column: str) -> str:
    """Return a SQL expression that splits text into lowercase ASCII alphanumeric tokens, keeping duplicates."""
    return f"regexp_extract_all(lower(regexp_replace({text_column}, '[^A-Za-z0-9]+', ' ', 'g')), '[a-z0-9]+')"


SERIALIZED_PRODUCTS = """
    SELECT side, id,
           'Title: ' || coalesce(title, 'None')
               || ' Category: ' || if(category IS NULL, 'None', split_part(category, '-', 1))
               || ' Price range: ' || if(power >= 0, '1' || repeat('0', power), '0.' || repeat('0', -power - 1) || '1')
               || ' Brand: ' || coalesce(brand, 'None') AS serialized_product,
           brand
    FROM (SELECT * FROM catalog_products WHERE price > 0) AS products
    ASOF JOIN (SELECT power, ('1e' || power)::DOUBLE AS bound FROM range(-307, 309) AS powers(power)) AS bounds
        ON price <= bound
"""

_ENRICHED_PAIRS = f"""
    WITH products AS (
        SELECT *, list_distinct({tokenize_sql("serialized_product")}) AS words FROM ({SERIALIZED_PRODUCTS})
    )
    SELECT l.id AS left_id, r.id AS right_id, pairs.label = 1 AS label, l.serialized_product AS left_product,
           r.serialized_product AS right_product, l.brand AS left_brand, r.brand AS right_brand,
           len(list_intersect(l.words, r.words)) AS shared, len(l.words) + len(r.words) - shared AS combined
    FROM matching_products AS pairs
    JOIN products AS l ON l.side = 'left' AND l.id = ltable_id
    JOIN products AS r ON r.side = 'right' AND r.id = rtable_id
    WHERE pairs.label IN (0, 1)
"""

PRODUCT_MODEL_MATCHES = f"""
    SELECT * EXCLUDE (shared, combined), 5 * shared >= 3 * combined AS prediction FROM ({_ENRICHED_PAIRS})
"""

MATCH_MISMATCHES = f"""
    SELECT left_product, right_product, prediction, label FROM ({PRODUCT_MODEL_MATCHES}) WHERE prediction <> label
"""

MATCH_QUALITY_BY_BRAND = f"""
    SELECT left_brand, count(*) FILTER (prediction AND label) AS true_positives,
           count(*) FILTER (prediction AND NOT label) AS false_positives,
           count(*) FILTER (NOT prediction AND label) AS false_negatives,
           count(*) FILTER (NOT prediction AND NOT label) AS true_negatives,
           (true_positives + true_negatives) / count(*) AS accuracy
    FROM ({PRODUCT_MODEL_MATCHES})
    GROUP BY left_brand
"""

TOP_PAIRED_BRANDS = f"""
    SELECT row_number() OVER (ORDER BY pair_count DESC, left_brand NULLS LAST)::INT AS rank, *
    FROM (SELECT left_brand, count(*) AS pair_count FROM ({_ENRICHED_PAIRS}) GROUP BY ALL)
    QUALIFY rank <= 10
"""

_TITLES = f"""
    SELECT side, id, title, list_distinct({tokenize_sql("title")}) AS words FROM catalog_products WHERE price > 0
"""

TITLE_MATCH_REPLIES = f"""
    WITH titles AS ({_TITLES}), compared AS (
        SELECT l.id AS left_id, r.id AS right_id, l.title IS NULL OR r.title IS NULL AS failed,
               len(list_intersect(l.words, r.words)) AS shared,
               greatest(len(l.words) + len(r.words) - shared, 1) AS combined
        FROM (SELECT DISTINCT ltable_id, rtable_id FROM matching_products)
        JOIN titles AS l ON l.side = 'left' AND l.id = ltable_id
        JOIN titles AS r ON r.side = 'right' AND r.id = rtable_id
    )
    SELECT left_id, right_id,
           CASE WHEN failed THEN NULL
                WHEN 10 * shared >= 7 * combined THEN 'Yes, they are.'
                WHEN 10 * shared >= 5 * combined THEN 'YES.'
                WHEN 10 * shared >= 4 * combined THEN 'yes!'
                ELSE 'no' END AS reply,
           reply IN ('Yes, they are.', 'YES.') AS prediction, failed
    FROM compared
"""

PRODUCT_CANDIDATE_PAIRS = f"""
    WITH postings AS (SELECT side, id, len(words) AS size, unnest(words) AS word FROM ({_TITLES}))
    SELECT l.id AS left_id, r.id AS right_id, count(*) / (l.size + r.size - count(*)) AS similarity
    FROM postings AS l JOIN postings AS r ON l.word = r.word AND l.side = 'left' AND r.side = 'right'
    GROUP BY l.id, r.id, l.size, r.size
    HAVING 5 * count(*) >= 3 * (l.size + r.size - count(*))
"""


def _clusters_sql(matches_query: str) -> str:
    """Return SQL for the connected components formed by the (left_id, right_id) edges in ``matches_query``."""
    return f"""
        WITH RECURSIVE listings AS (
            SELECT side, id, row_number() OVER (ORDER BY side, id) AS node FROM catalog_products
        ), links AS MATERIALIZED (
            SELECT DISTINCT unnest([l.node, r.node]) AS a, unnest([r.node, l.node]) AS b
            FROM ({matches_query})
            JOIN listings AS l ON l.side = 'left' AND l.id = left_id
            JOIN listings AS r ON r.side = 'right' AND r.id = right_id
        ), reached(origin, node) AS (
            SELECT node, node FROM listings
            UNION SELECT origin, b FROM reached JOIN links ON a = node WHERE b > origin
        ), roots AS (SELECT node, min(origin) AS root FROM reached GROUP BY node)
        SELECT member.side, member.id, head.side AS cluster_side, head.id AS cluster_id,
               count(*) OVER (PARTITION BY root) AS cluster_size
        FROM roots JOIN listings AS member ON member.node = roots.node JOIN listings AS head ON head.node = root
    """


PRODUCT_MATCH_CLUSTERS = _clusters_sql(
    "SELECT ltable_id AS left_id, rtable_id AS right_id FROM matching_products WHERE label = 1"
)

RESOLVED_CATALOG = _clusters_sql(f"""
    WITH texts AS (SELECT *, list_distinct({tokenize_sql("serialized_product")}) AS words FROM ({SERIALIZED_PRODUCTS}))
    SELECT left_id, right_id
    FROM ({PRODUCT_CANDIDATE_PAIRS})
    JOIN texts AS l ON l.side = 'left' AND l.id = left_id
    JOIN texts AS r ON r.side = 'right' AND r.id = right_id
    WHERE 8 * len(list_intersect(l.words, r.words)) >= 3 * (len(l.words) + len(r.words))
""")
