WITH h AS (SELECT e.track_uri AS track_id, e.track_name AS track_name, min(landed_at) AS first_seen,
                  max(landed_at) AS last_seen, count(*) AS n_entries
           FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE e.track_uri IS NOT NULL AND e.track_name IS NOT NULL GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY last_seen DESC, n_entries DESC, track_name) = 1 AS is_current
FROM h
