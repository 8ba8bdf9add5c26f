"""Independent brute-force reference query for the vector search, in DuckDB SQL."""

NEAREST_VECTORS = """
    WITH usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS vector
        FROM embeddings
        WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
          AND len([x FOR x IN embedding IF x <> 0]) > 0
    ), scored AS (
        SELECT q.vec_id AS query_id, n.vec_id AS neighbor_id,
               round(list_cosine_similarity(q.vector, n.vector), 6) AS score
        FROM usable AS q JOIN usable AS n ON q.vec_id <> n.vec_id
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, neighbor_id)::INT AS rank,
           neighbor_id, score
    FROM scored
    QUALIFY rank <= 3
"""
