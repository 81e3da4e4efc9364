-- late_delivery_report: the full result computed from the landing tables.
SELECT 'utility_1_circuits' AS table_name, r.delivery_period, count(*) AS rows, count(*) FILTER (WHERE r.received_at > c.cutoff) AS late_rows, max(r.received_at) AS last_received_at FROM utility_1_circuits r JOIN (SELECT delivery_period, lead(first_received) OVER (ORDER BY delivery_period) AS cutoff FROM (SELECT delivery_period, min(received_at) AS first_received FROM utility_1_circuits GROUP BY delivery_period)) c ON r.delivery_period = c.delivery_period WHERE c.cutoff IS NOT NULL GROUP BY r.delivery_period UNION ALL SELECT 'utility_1_install_der' AS table_name, r.delivery_period, count(*) AS rows, count(*) FILTER (WHERE r.received_at > c.cutoff) AS late_rows, max(r.received_at) AS last_received_at FROM utility_1_install_der r JOIN (SELECT delivery_period, lead(first_received) OVER (ORDER BY delivery_period) AS cutoff FROM (SELECT delivery_period, min(received_at) AS first_received FROM utility_1_install_der GROUP BY delivery_period)) c ON r.delivery_period = c.delivery_period WHERE c.cutoff IS NOT NULL GROUP BY r.delivery_period UNION ALL SELECT 'utility_1_planned_der' AS table_name, r.delivery_period, count(*) AS rows, count(*) FILTER (WHERE r.received_at > c.cutoff) AS late_rows, max(r.received_at) AS last_received_at FROM utility_1_planned_der r JOIN (SELECT delivery_period, lead(first_received) OVER (ORDER BY delivery_period) AS cutoff FROM (SELECT delivery_period, min(received_at) AS first_received FROM utility_1_planned_der GROUP BY delivery_period)) c ON r.delivery_period = c.delivery_period WHERE c.cutoff IS NOT NULL GROUP BY r.delivery_period UNION ALL SELECT 'utility_2_circuits' AS table_name, r.delivery_period, count(*) AS rows, count(*) FILTER (WHERE r.received_at > c.cutoff) AS late_rows, max(r.received_at) AS last_received_at FROM utility_2_circuits r JOIN (SELECT delivery_period, lead(first_received) OVER (ORDER BY delivery_period) AS cutoff FROM (SELECT delivery_period, min(received_at) AS first_received FROM utility_2_circuits GROUP BY delivery_period)) c ON r.delivery_period = c.delivery_period WHERE c.cutoff IS NOT NULL GROUP BY r.delivery_period UNION ALL SELECT 'utility_2_install_der' AS table_name, r.delivery_period, count(*) AS rows, count(*) FILTER (WHERE r.received_at > c.cutoff) AS late_rows, max(r.received_at) AS last_received_at FROM utility_2_install_der r JOIN (SELECT delivery_period, lead(first_received) OVER (ORDER BY delivery_period) AS cutoff FROM (SELECT delivery_period, min(received_at) AS first_received FROM utility_2_install_der GROUP BY delivery_period)) c ON r.delivery_period = c.delivery_period WHERE c.cutoff IS NOT NULL GROUP BY r.delivery_period UNION ALL SELECT 'utility_2_planned_der' AS table_name, r.delivery_period, count(*) AS rows, count(*) FILTER (WHERE r.received_at > c.cutoff) AS late_rows, max(r.received_at) AS last_received_at FROM utility_2_planned_der r JOIN (SELECT delivery_period, lead(first_received) OVER (ORDER BY delivery_period) AS cutoff FROM (SELECT delivery_period, min(received_at) AS first_received FROM utility_2_planned_der GROUP BY delivery_period)) c ON r.delivery_period = c.delivery_period WHERE c.cutoff IS NOT NULL GROUP BY r.delivery_period
