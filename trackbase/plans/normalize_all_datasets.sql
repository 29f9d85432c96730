WITH c AS (SELECT CAST(r.pid AS INTEGER) AS playlist_id, r.name AS playlist_name,
       u.t.track_uri AS track_id, u.t.track_name AS track_name,
       u.t.artist_uri AS artist_id, u.t.artist_name AS artist_name, r.dataset
FROM playlist_records r, unnest(r.tracks) AS u(t)),
a AS (SELECT * FROM c WHERE playlist_id IS NOT NULL AND playlist_name IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL),
counts AS (
  SELECT dataset, 'clean' AS table_name, count(*) AS n FROM c GROUP BY 1
  UNION ALL SELECT dataset, 'quarantine', count(*) FROM c WHERE NOT (playlist_id IS NOT NULL AND playlist_name IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL) GROUP BY 1
  UNION ALL SELECT dataset, 'artists', count(DISTINCT artist_id) FROM a GROUP BY 1
  UNION ALL SELECT dataset, 'tracks', count(DISTINCT track_id) FROM a GROUP BY 1
  UNION ALL SELECT dataset, 'playlists', count(DISTINCT playlist_id) FROM a GROUP BY 1
  UNION ALL SELECT dataset, 'edges', count(*) FROM (SELECT DISTINCT dataset, playlist_id, track_id FROM a) GROUP BY 1),
grid AS (SELECT d.dataset, t.table_name FROM (SELECT DISTINCT dataset FROM playlist_records) d,
         (VALUES ('clean'), ('quarantine'), ('artists'), ('tracks'), ('playlists'), ('edges')) t(table_name))
SELECT g.dataset, g.table_name, coalesce(c.n, 0) AS n_rows
FROM grid g LEFT JOIN counts c ON g.dataset = c.dataset AND g.table_name = c.table_name
