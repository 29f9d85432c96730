WITH e AS (SELECT r.dataset, u.t AS t FROM playlist_records r, unnest(r.tracks) AS u(t)),
x AS (SELECT dataset, count(*) AS n_entries,
             count(*) FILTER (WHERE t.track_uri IS NULL) AS null_track_uri,
             count(*) FILTER (WHERE t.track_name IS NULL) AS null_track_name,
             count(*) FILTER (WHERE t.artist_uri IS NULL) AS null_artist_uri,
             count(*) FILTER (WHERE t.artist_name IS NULL) AS null_artist_name,
             count(*) FILTER (WHERE t.album_uri IS NULL) AS null_album_uri,
             count(*) FILTER (WHERE t.duration_ms IS NULL) AS null_duration_ms
      FROM e GROUP BY dataset)
SELECT d.dataset, d.n_records, d.n_no_tracks, coalesce(x.n_entries, 0) AS n_entries,
       coalesce(null_track_uri, 0) AS null_track_uri, coalesce(null_track_name, 0) AS null_track_name,
       coalesce(null_artist_uri, 0) AS null_artist_uri, coalesce(null_artist_name, 0) AS null_artist_name,
       coalesce(null_album_uri, 0) AS null_album_uri, coalesce(null_duration_ms, 0) AS null_duration_ms
FROM (SELECT dataset, count(*) AS n_records, count(*) FILTER (WHERE coalesce(len(tracks), 0) = 0) AS n_no_tracks
      FROM playlist_records GROUP BY dataset) d LEFT JOIN x ON d.dataset = x.dataset
