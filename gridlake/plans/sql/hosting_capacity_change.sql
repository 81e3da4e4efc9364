-- hosting_capacity_change: the full result computed from the landing tables.
SELECT Master_CDF AS circuit_id, min(delivery_period) AS first_period, max(delivery_period) AS last_period, (list(feeder_max_hc ORDER BY delivery_period))[1] AS first_max_hc, (list(feeder_max_hc ORDER BY delivery_period DESC))[1] AS last_max_hc, (list(feeder_max_hc ORDER BY delivery_period DESC))[1] - (list(feeder_max_hc ORDER BY delivery_period))[1] AS change FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY Master_CDF, delivery_period ORDER BY color ASC NULLS LAST, feeder_voltage ASC NULLS LAST, feeder_max_hc ASC NULLS LAST, feeder_min_hc ASC NULLS LAST, feeder_dg_connected_since_refresh ASC NULLS LAST, hca_refresh_date ASC NULLS LAST, shape_length ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM utility_2_circuits WHERE Master_CDF IS NOT NULL) WHERE rn = 1) GROUP BY Master_CDF HAVING count(*) >= 2
