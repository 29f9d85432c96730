SELECT e.artist_uri AS artist_id, count(DISTINCT e.artist_name) AS n_names, count(*) AS n_entries
FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE e.artist_uri IS NOT NULL GROUP BY 1 HAVING count(DISTINCT e.artist_name) >= 2
