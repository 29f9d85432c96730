WITH c AS (SELECT e.artist_uri AS artist_id, count(DISTINCT pid) AS n_playlists, count(*) AS n_entries
           FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE pid IS NOT NULL AND e.artist_uri IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n_playlists DESC, n_entries DESC, artist_id) AS INTEGER) AS rank,
       artist_id, n_playlists, n_entries
FROM c QUALIFY rank <= 100
