WITH d AS (SELECT *, row_number() OVER () AS rid FROM (SELECT DISTINCT * FROM playlist_records) x)
SELECT slice_path, pid, modified_at, u.t.track_uri AS track_id, CAST(count(*) AS INTEGER) AS n_occurrences
FROM d, unnest(d.tracks) AS u(t) WHERE u.t.track_uri IS NOT NULL
GROUP BY rid, slice_path, pid, modified_at, u.t.track_uri HAVING count(*) >= 2
