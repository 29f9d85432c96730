WITH c AS (
  SELECT CAST(r.pid AS INTEGER) AS playlist_id, r.name AS playlist_name,
         u.t.track_uri AS track_id, u.t.track_name AS track_name,
         u.t.artist_uri AS artist_id, u.t.artist_name AS artist_name, r.dataset
  FROM playlist_records r, unnest(r.tracks) AS u(t)),
artists AS (SELECT dataset, artist_id AS id, artist_name AS name FROM c
            QUALIFY row_number() OVER (PARTITION BY dataset, artist_id ORDER BY artist_name IS NULL, artist_name) = 1),
tracks AS (SELECT dataset, track_id AS id, track_name AS name, artist_id FROM c
           QUALIFY row_number() OVER (PARTITION BY dataset, track_id
               ORDER BY (track_name IS NULL OR artist_id IS NULL), track_name NULLS FIRST, artist_id NULLS FIRST) = 1),
playlists AS (SELECT dataset, playlist_id AS id, playlist_name AS name FROM c
              QUALIFY row_number() OVER (PARTITION BY dataset, playlist_id ORDER BY playlist_name IS NULL, playlist_name) = 1),
edges AS (SELECT DISTINCT dataset, track_id, playlist_id FROM c),
cols AS (
  SELECT dataset, 'artists' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS n_nulls, count(*) AS n_rows FROM artists GROUP BY 1
  UNION ALL SELECT dataset, 'artists', 'name', count(*) FILTER (WHERE name IS NULL), count(*) FROM artists GROUP BY 1
  UNION ALL SELECT dataset, 'tracks', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM tracks GROUP BY 1
  UNION ALL SELECT dataset, 'tracks', 'name', count(*) FILTER (WHERE name IS NULL), count(*) FROM tracks GROUP BY 1
  UNION ALL SELECT dataset, 'tracks', 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), count(*) FROM tracks GROUP BY 1
  UNION ALL SELECT dataset, 'playlists', 'id', count(*) FILTER (WHERE id IS NULL), count(*) FROM playlists GROUP BY 1
  UNION ALL SELECT dataset, 'playlists', 'name', count(*) FILTER (WHERE name IS NULL), count(*) FROM playlists GROUP BY 1
  UNION ALL SELECT dataset, 'edges', 'track_id', count(*) FILTER (WHERE track_id IS NULL), count(*) FROM edges GROUP BY 1
  UNION ALL SELECT dataset, 'edges', 'playlist_id', count(*) FILTER (WHERE playlist_id IS NULL), count(*) FROM edges GROUP BY 1)
SELECT c.dataset, table_name, column_name, n_nulls, n_rows, v.loadable
FROM cols c JOIN (SELECT dataset, max(n_nulls) = 0 AS loadable FROM cols GROUP BY 1) v ON c.dataset = v.dataset
