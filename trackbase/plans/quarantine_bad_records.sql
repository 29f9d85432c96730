WITH f AS (
  SELECT slice_path, dataset, pid,
         pid IS NULL AS null_pid,
         coalesce(pid < -2147483648 OR pid > 2147483647, false) AS pid_out_of_range,
         name IS NULL AS null_name,
         coalesce(len(tracks), 0) = 0 AS no_tracks,
         coalesce(len(list_filter(tracks, lambda e: e.track_uri IS NULL OR e.artist_uri IS NULL)) > 0, false) AS null_entry_key,
         coalesce(len(list_filter(tracks, lambda e: e.track_name IS NULL OR e.artist_name IS NULL)) > 0, false) AS null_entry_name
  FROM playlist_records)
SELECT * FROM f WHERE null_pid OR pid_out_of_range OR null_name OR no_tracks OR null_entry_key OR null_entry_name
