WITH e AS (SELECT dataset = 'first-10' AS in_d, pid, e.track_uri, e.artist_uri FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x),
ids AS (SELECT in_d, 'track' AS kind, track_uri AS id FROM e
        UNION ALL SELECT in_d, 'artist', artist_uri FROM e
        UNION ALL SELECT in_d, 'playlist', CAST(pid AS VARCHAR) FROM e)
SELECT kind, id FROM ids WHERE id IS NOT NULL GROUP BY kind, id HAVING bool_and(in_d)
