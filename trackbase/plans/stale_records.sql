SELECT slice_path, dataset, pid, modified_at, landed_at,
       CAST(floor((epoch_us(landed_at) - modified_at * 1000000) / 86400000000.0) AS INTEGER) AS age_days
FROM playlist_records WHERE epoch_us(landed_at) - modified_at * 1000000 > 365 * 86400 * CAST(1000000 AS BIGINT)
