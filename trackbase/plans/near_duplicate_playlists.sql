WITH s AS (SELECT DISTINCT l.pid, u.t.track_uri AS track
FROM (SELECT * FROM playlist_records WHERE pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid
                           ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1) l, unnest(l.tracks) AS u(t)
WHERE u.t.track_uri IS NOT NULL),
n AS (SELECT pid, count(*) AS n FROM s GROUP BY 1 HAVING count(*) >= 5),
t AS (SELECT s.* FROM s JOIN n USING (pid)),
i AS (SELECT a.pid AS pid_a, b.pid AS pid_b, count(*) AS n_shared
      FROM t a JOIN t b ON a.track = b.track AND a.pid < b.pid GROUP BY 1, 2)
SELECT pid_a, pid_b, n_shared, n_shared / (na.n + nb.n - n_shared) AS jaccard
FROM i JOIN n na ON na.pid = pid_a JOIN n nb ON nb.pid = pid_b
WHERE n_shared / (na.n + nb.n - n_shared) >= 0.8
