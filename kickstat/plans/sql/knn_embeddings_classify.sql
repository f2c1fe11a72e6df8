-- Nearest-neighbour labels of held-out embedding vectors.
-- DuckDB SQL over the stored tables registered as views under their names.
WITH clean AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v, len(embedding) AS dim
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL AND list_count(embedding) = len(embedding)),
top_dim AS (SELECT dim FROM clean GROUP BY dim ORDER BY COUNT(*) DESC, dim LIMIT 1),
usable AS (
    SELECT c.*, CASE WHEN CAST(('0x' || substr(md5('42|' || CAST(vec_id AS VARCHAR)), 1, 8))::UBIGINT AS BIGINT)
                          < 0.33 * 4294967296 THEN 'test' ELSE 'train' END AS split
    FROM clean c WHERE dim = (SELECT dim FROM top_dim)),
pairs AS (
    SELECT q.vec_id, q.label, t.vec_id AS nb, t.label AS nb_label,
           round(sqrt(list_sum(list_transform(list_zip(q.v, t.v), lambda z: (z[1] - z[2]) * (z[1] - z[2])))), 9) AS d
    FROM usable q JOIN usable t ON q.split = 'test' AND t.split = 'train'),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vec_id ORDER BY d, nb) AS place FROM pairs),
votes AS (SELECT vec_id, label, nb_label, COUNT(*) AS c FROM ranked WHERE place <= 26 GROUP BY 1, 2, 3),
pick AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY vec_id ORDER BY c DESC, nb_label) AS r FROM votes) WHERE r = 1)
SELECT u.vec_id, u.label, p.nb_label AS pred
FROM usable u LEFT JOIN pick p ON p.vec_id = u.vec_id WHERE u.split = 'test'
