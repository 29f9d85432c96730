WITH s AS (SELECT DISTINCT l.pid, u.t.track_uri AS track
FROM (SELECT * FROM playlist_records WHERE pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid
                           ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1) l, unnest(l.tracks) AS u(t)
WHERE u.t.track_uri IS NOT NULL)
SELECT x.track AS track_a, y.track AS track_b, count(*) AS n_playlists
FROM s x JOIN s y ON x.pid = y.pid AND x.track < y.track
GROUP BY 1, 2 HAVING count(*) >= 20
