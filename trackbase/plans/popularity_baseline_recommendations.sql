WITH s AS (SELECT DISTINCT l.pid, u.t.track_uri AS track
FROM (SELECT * FROM playlist_records WHERE pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid
                           ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1) l, unnest(l.tracks) AS u(t)
WHERE u.t.track_uri IS NOT NULL),
pids AS (SELECT pid FROM (SELECT * FROM playlist_records WHERE pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid
                           ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1) l),
pop AS (SELECT track, row_number() OVER (ORDER BY count(*) DESC, track) AS r FROM s GROUP BY track),
cand AS (SELECT p.pid, pop.track, pop.r FROM pids p, pop
         WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.pid = p.pid AND s.track = pop.track))
SELECT pid, CAST(row_number() OVER (PARTITION BY pid ORDER BY r) AS INTEGER) AS rank, track AS track_id
FROM cand QUALIFY rank <= 100
