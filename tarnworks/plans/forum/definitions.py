"""DuckDB SQL reference queries for the expected output of the forum jobs with the offline embedding model."""

from tarnworks.plans.products.definitions import tokenize_sql

_RECENT_FILTER = "creationdate > TIMESTAMPTZ '2016-10-19 00:00:00+00'"

# Bitwise CRC-32 of an ASCII word, using the standard reflected polynomial.
_CRC32 = f"""
    xor(list_reduce(
            [((ord(word[bit // 8 + 1]) >> (bit % 8)) & 1)::BIGINT FOR bit IN range(8 * len(word))],
            lambda crc, bit: xor(crc >> 1, xor(crc & 1, bit) * {0xEDB88320}),
            {0xFFFFFFFF}::BIGINT),
        {0xFFFFFFFF})
"""


def embedded(query: str, text_column: str) -> str:
    """Return SQL that adds an ``embedding`` of ``text_column`` to each row of ``query``."""
    return f"""
        WITH texts AS MATERIALIZED (SELECT *, row_number() OVER () AS text_number FROM ({query})),
        words AS (SELECT text_number, unnest({tokenize_sql(text_column)}) AS word FROM texts),
        slots AS (SELECT word, {_CRC32} % 64 AS slot FROM (SELECT DISTINCT word FROM words)),
        tallies AS (SELECT text_number, histogram(slot) AS tally FROM words JOIN slots USING (word) GROUP BY 1),
        counted AS (
            SELECT * EXCLUDE (text_number, tally), [coalesce(tally[slot], 0)::DOUBLE FOR slot IN range(64)] AS counts
            FROM texts LEFT JOIN tallies USING (text_number)
        )
        SELECT * EXCLUDE (counts),
               [n / greatest(sqrt(list_inner_product(counts, counts)), 1) FOR n IN counts] AS embedding
        FROM counted
    """


THREADS = f"""
    SELECT q.id AS question_id, q.title || ' ' || q.body AS question_text, a.body AS answer_text,
           list(t.tag ORDER BY t.tag NULLS LAST) AS tags
    FROM qa_questions AS q JOIN qa_answers AS a ON a.parentid = q.id JOIN qa_tags AS t ON t.id = q.id
    WHERE q.{_RECENT_FILTER} AND a.{_RECENT_FILTER}
    GROUP BY ALL
"""

QUESTION_PRIMARY_TAGS = f"""
    SELECT DISTINCT question_id, if(tags[1] IN ('javascript', 'python', 'c++'), tags[1], 'unknown') AS primary_tag
    FROM ({THREADS})
"""

_PASSAGES = f"""
    SELECT question_id, left(coalesce(question_text, 'None') || ' ' || coalesce(answer_text, 'None'), 600) AS chunk_text
    FROM ({THREADS})
"""
_UNANSWERED_QUESTIONS = """
    SELECT id AS query_id, title FROM qa_questions
    WHERE title IS NOT NULL AND id NOT IN (SELECT parentid FROM qa_answers)
"""


def nearest_passages_sql(k: int) -> str:
    """Return SQL that finds the top ``k`` passages for each unanswered question by brute-force search."""
    return f"""
        SELECT query_id,
               row_number() OVER (PARTITION BY query_id ORDER BY score DESC, question_id, chunk_text)::INT AS rank,
               question_id, score, chunk_text
        FROM (
            SELECT query_id, question_id, chunk_text, round(list_inner_product(q.embedding, p.embedding), 6) AS score
            FROM ({embedded(_UNANSWERED_QUESTIONS, "title")}) AS q, ({embedded(_PASSAGES, "chunk_text")}) AS p
        )
        QUALIFY rank <= {k}
    """


SEMANTIC_SEARCH = nearest_passages_sql(3)

TEXT_LABELS = """
    SELECT task, id, if(body <> '', coalesce(upper(label), 'unsure'), NULL) AS reply, label,
           CASE WHEN coalesce(body, '') = '' THEN 'no_text' WHEN label IS NULL THEN 'invalid_reply' END AS error
    FROM (
        SELECT *, if(list_max(uses) > 0, labels[list_position(uses, list_max(uses))], NULL) AS label
        FROM (
            SELECT *, [len([word FOR word IN words IF lower(word) = lower(offered)]) FOR offered IN labels] AS uses
            FROM (
                SELECT *, regexp_extract_all(body, '[A-Za-z0-9]+') AS words
                FROM (
                    SELECT 'subject' AS task, id, body, ['File', 'Table', 'Socket', 'Thread'] AS labels
                    FROM qa_questions
                    UNION ALL SELECT 'advice', id, body, ['Wrap', 'Drop', 'Copy'] FROM qa_answers
                )
            )
        )
    )
"""
