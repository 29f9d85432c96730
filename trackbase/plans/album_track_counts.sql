SELECT e.album_uri AS album_id, count(DISTINCT e.track_uri) AS n_tracks,
       count(DISTINCT pid) AS n_playlists, count(*) AS n_entries
FROM (SELECT r.*, u.idx - 1 AS idx, u.t AS e
FROM playlist_records r, unnest(r.tracks) WITH ORDINALITY AS u(t, idx)) x WHERE e.album_uri IS NOT NULL GROUP BY 1
