WITH c AS (SELECT CAST(r.pid AS INTEGER) AS playlist_id, r.name AS playlist_name,
       u.t.track_uri AS track_id, u.t.track_name AS track_name,
       u.t.artist_uri AS artist_id, u.t.artist_name AS artist_name, r.dataset
FROM playlist_records r, unnest(r.tracks) AS u(t))
SELECT 'playlist_id' AS column_name, count(*) FILTER (WHERE playlist_id IS NULL) AS n_nulls, count(*) AS n_rows FROM c
UNION ALL SELECT 'playlist_name', count(*) FILTER (WHERE playlist_name IS NULL), count(*) FROM c
UNION ALL SELECT 'track_id', count(*) FILTER (WHERE track_id IS NULL), count(*) FROM c
UNION ALL SELECT 'track_name', count(*) FILTER (WHERE track_name IS NULL), count(*) FROM c
UNION ALL SELECT 'artist_id', count(*) FILTER (WHERE artist_id IS NULL), count(*) FROM c
UNION ALL SELECT 'artist_name', count(*) FILTER (WHERE artist_name IS NULL), count(*) FROM c
