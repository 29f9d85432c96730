SELECT pid, CAST(coalesce(len(tracks), 0) AS INTEGER) AS num_tracks,
       CAST(coalesce(len(list_distinct(list_filter(tracks, lambda e: e.track_uri IS NOT NULL).apply(lambda e: e.track_uri))), 0) AS INTEGER) AS num_distinct_tracks,
       CAST(coalesce(len(list_distinct(list_filter(tracks, lambda e: e.artist_uri IS NOT NULL).apply(lambda e: e.artist_uri))), 0) AS INTEGER) AS num_artists,
       CAST(coalesce(len(list_distinct(list_filter(tracks, lambda e: e.album_uri IS NOT NULL).apply(lambda e: e.album_uri))), 0) AS INTEGER) AS num_albums,
       CAST(list_sum(list_filter(tracks, lambda e: e.duration_ms IS NOT NULL).apply(lambda e: e.duration_ms)) AS BIGINT) AS duration_ms,
       num_followers
FROM (SELECT * FROM playlist_records WHERE pid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pid
                           ORDER BY modified_at DESC NULLS LAST, landed_at DESC, slice_path, coalesce(len(tracks), 0) DESC, name NULLS LAST, num_followers DESC NULLS LAST) = 1) l
