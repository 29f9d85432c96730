WITH s AS (SELECT DISTINCT l.pid, u.t.track_uri AS track
FROM (SELECT * FROM playlist_records WHERE pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid
                           ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1) l, unnest(l.tracks) AS u(t)
WHERE u.t.track_uri IS NOT NULL),
seeds AS (SELECT track FROM s GROUP BY track ORDER BY count(*) DESC, track LIMIT 100),
co AS (SELECT x.track AS seed, y.track AS other, count(*) AS n
       FROM s x JOIN seeds ON x.track = seeds.track JOIN s y ON x.pid = y.pid AND y.track <> x.track
       GROUP BY 1, 2)
SELECT seed AS track_id, CAST(row_number() OVER (PARTITION BY seed ORDER BY n DESC, other) AS INTEGER) AS rank,
       other AS other_track_id, n AS n_playlists
FROM co QUALIFY rank <= 10
