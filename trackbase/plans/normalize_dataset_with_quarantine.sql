WITH c AS (SELECT * FROM (SELECT CAST(r.pid AS INTEGER) AS playlist_id, r.name AS playlist_name,
       u.t.track_uri AS track_id, u.t.track_name AS track_name,
       u.t.artist_uri AS artist_id, u.t.artist_name AS artist_name, r.dataset
FROM playlist_records r, unnest(r.tracks) AS u(t)) f WHERE dataset = 'first-10'),
a AS (SELECT * FROM c WHERE playlist_id IS NOT NULL AND playlist_name IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL)
SELECT 'clean' AS table_name, count(*) AS n_rows FROM c
UNION ALL SELECT 'quarantine', count(*) FROM c WHERE NOT (playlist_id IS NOT NULL AND playlist_name IS NOT NULL AND track_id IS NOT NULL AND track_name IS NOT NULL AND artist_id IS NOT NULL AND artist_name IS NOT NULL)
UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM a
UNION ALL SELECT 'tracks', count(DISTINCT track_id) FROM a
UNION ALL SELECT 'playlists', count(DISTINCT playlist_id) FROM a
UNION ALL SELECT 'edges', count(*) FROM (SELECT DISTINCT playlist_id, track_id FROM a)
