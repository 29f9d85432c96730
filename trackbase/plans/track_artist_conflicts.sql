SELECT e.track_uri AS track_id, count(DISTINCT e.artist_uri) AS n_artists, count(*) AS n_entries
FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE e.track_uri IS NOT NULL GROUP BY 1 HAVING count(DISTINCT e.artist_uri) >= 2
