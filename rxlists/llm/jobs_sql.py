"""DuckDB reference queries for the two vector searches, using brute-force all-pairs comparison."""

_FINITE_VECTORS_SQL = """
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)"""

COSINE_NEIGHBOURS_SQL = f"""
WITH vectors AS (SELECT * FROM ({_FINITE_VECTORS_SQL}) WHERE list_inner_product(v, v) > 0),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)
        / (sqrt(list_inner_product(q.v, q.v)) * sqrt(list_inner_product(c.v, c.v))) AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5"""

PRODUCT_NEIGHBOURS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(v, lambda x: floor(64 * x)) AS v FROM ({_FINITE_VECTORS_SQL})),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20"""
