WITH c AS (SELECT e.track_uri AS track_id, count(DISTINCT pid) AS n_playlists
           FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE pid IS NOT NULL AND e.track_uri IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_playlists DESC, track_id) AS INTEGER) AS rank, track_id, n_playlists
FROM c QUALIFY rank <= 100
