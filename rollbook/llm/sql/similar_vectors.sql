WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM usable x JOIN usable y ON len(x.v) = len(y.v) AND x.vec_id != y.vec_id
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.95 END
), reach AS (
    SELECT vec_id, vec_id AS reached FROM embeddings
    UNION
    SELECT vec_id, b FROM reach JOIN links ON a = reached
)
SELECT
    vec_id,
    (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(reached) AS component_id,
    vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id
