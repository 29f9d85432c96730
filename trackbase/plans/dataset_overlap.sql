WITH s AS (SELECT DISTINCT dataset, e.track_uri AS t FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE e.track_uri IS NOT NULL),
n AS (SELECT dataset, count(*) AS n FROM s GROUP BY 1)
SELECT a.dataset AS dataset_a, b.dataset AS dataset_b, count(*) AS n_shared, na.n AS n_a, nb.n AS n_b
FROM s a JOIN s b ON a.t = b.t AND a.dataset < b.dataset
JOIN n na ON na.dataset = a.dataset JOIN n nb ON nb.dataset = b.dataset
GROUP BY 1, 2, 4, 5
