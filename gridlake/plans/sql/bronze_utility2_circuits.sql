-- bronze_utility2_circuits: the full result computed from the landing tables.
WITH b2c AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY circuit_id ORDER BY delivery_period DESC, color ASC NULLS LAST, feeder_voltage ASC NULLS LAST, feeder_max_hc ASC NULLS LAST, feeder_min_hc ASC NULLS LAST, feeder_dg_connected_since_refresh ASC NULLS LAST, hca_refresh_date ASC NULLS LAST, shape_length ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT Master_CDF AS circuit_id, color, feeder_voltage, feeder_max_hc, feeder_min_hc, feeder_dg_connected_since_refresh, CASE WHEN regexp_full_match(substr(hca_refresh_date,1,10), '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(substr(hca_refresh_date,1,10), '%Y/%m/%d') AS DATE) END AS hca_refresh_date, shape_length, delivery_period, received_at FROM utility_2_circuits)) WHERE rn = 1)
SELECT * FROM b2c
