-- The five largest inner products of quantised vectors for each id divisible by 50, from all pairs.
WITH
    quantised AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ),
    scored AS (
        SELECT asking.vec_id AS query_id, other.vec_id, coalesce(
            list_sum(list_transform(list_zip(asking.vector, other.vector), lambda pair: pair[1] * pair[2])), 0
        )::BIGINT AS score
        FROM quantised AS asking JOIN quantised AS other ON asking.vec_id <> other.vec_id
        WHERE asking.vec_id % 50 = 0
    )
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
