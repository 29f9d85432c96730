WITH r AS (SELECT *, list_distinct(list_filter(tracks, lambda e: e.track_uri IS NOT NULL).apply(lambda e: e.track_uri)) AS ts,
                  list_distinct(list_filter(tracks, lambda e: e.artist_uri IS NOT NULL).apply(lambda e: e.artist_uri)) AS ars
           FROM playlist_records WHERE pid IS NOT NULL),
before AS (SELECT * FROM r WHERE dataset <> 'first-10'
           QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1),
d AS (SELECT * FROM r WHERE dataset = 'first-10'
      QUALIFY row_number() OVER (PARTITION BY pid ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1),
applied AS (SELECT d.*, CASE WHEN b.pid IS NULL THEN 'insert' ELSE 'replace' END AS action
            FROM d LEFT JOIN before b ON d.pid = b.pid
            WHERE b.pid IS NULL
               OR coalesce(d.modified_at, -9223372036854775807) > coalesce(b.modified_at, -9223372036854775807)
               OR (d.modified_at IS NOT DISTINCT FROM b.modified_at AND d.landed_at > b.landed_at)
               OR (d.modified_at IS NOT DISTINCT FROM b.modified_at AND d.landed_at = b.landed_at AND d.slice_path < b.slice_path)),
after AS (SELECT pid, ts FROM before WHERE pid NOT IN (SELECT pid FROM applied)
          UNION ALL SELECT pid, ts FROM applied),
b_edges AS (SELECT DISTINCT pid, unnest(ts) AS t FROM before),
a_edges AS (SELECT DISTINCT pid, unnest(ts) AS t FROM applied),
b_tracks AS (SELECT DISTINCT unnest(ts) AS id FROM before),
b_artists AS (SELECT DISTINCT unnest(ars) AS id FROM before),
a_tracks AS (SELECT DISTINCT unnest(ts) AS id FROM applied),
a_artists AS (SELECT DISTINCT unnest(ars) AS id FROM applied)
SELECT 'artists' AS table_name, (SELECT count(*) FROM a_artists WHERE id NOT IN (SELECT id FROM b_artists)) AS n_inserted,
       0 AS n_replaced, (SELECT count(*) FROM (SELECT id FROM b_artists UNION SELECT id FROM a_artists)) AS n_rows
UNION ALL SELECT 'tracks', (SELECT count(*) FROM a_tracks WHERE id NOT IN (SELECT id FROM b_tracks)), 0,
       (SELECT count(*) FROM (SELECT id FROM b_tracks UNION SELECT id FROM a_tracks))
UNION ALL SELECT 'playlists', (SELECT count(*) FROM applied WHERE action = 'insert'),
       (SELECT count(*) FROM applied WHERE action = 'replace'), (SELECT count(*) FROM after)
UNION ALL SELECT 'edges', (SELECT count(*) FROM a_edges e WHERE NOT EXISTS (SELECT 1 FROM b_edges b WHERE b.pid = e.pid AND b.t = e.t)), 0,
       (SELECT count(*) FROM (SELECT DISTINCT pid, unnest(ts) FROM after))
