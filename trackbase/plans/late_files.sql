WITH f AS (SELECT dataset, slice_path, min(landed_at) AS landed_at, count(*) AS n_records
           FROM playlist_records GROUP BY 1, 2),
first AS (SELECT dataset, min(landed_at) AS t0 FROM f GROUP BY 1)
SELECT f.dataset, f.slice_path, f.landed_at,
       (epoch_us(f.landed_at) - epoch_us(first.t0)) / 3600000000.0 AS delay_hours, f.n_records
FROM f JOIN first ON f.dataset = first.dataset
WHERE (epoch_us(f.landed_at) - epoch_us(first.t0)) / 3600000000.0 > 24
