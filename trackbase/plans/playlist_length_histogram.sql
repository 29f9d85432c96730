SELECT dataset, CAST(floor(coalesce(len(tracks), 0) / 10) * 10 AS INTEGER) AS bucket_start,
       count(*) AS n_records
FROM playlist_records GROUP BY 1, 2
