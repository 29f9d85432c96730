WITH s AS (SELECT DISTINCT pid, e.artist_uri AS artist FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE pid IS NOT NULL AND e.artist_uri IS NOT NULL)
SELECT x.artist AS artist_a, y.artist AS artist_b, count(*) AS n_playlists
FROM s x JOIN s y ON x.pid = y.pid AND x.artist < y.artist
GROUP BY 1, 2 HAVING count(*) >= 10
