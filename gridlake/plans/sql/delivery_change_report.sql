-- delivery_change_report: the full result computed from the landing tables.
WITH k AS (SELECT delivery_period, CASE WHEN lag(delivery_period) OVER w IS NULL THEN 'new' WHEN SERVICE_STREET_ADDRESS IS NOT DISTINCT FROM lag(SERVICE_STREET_ADDRESS) OVER w AND DER_TYPE IS NOT DISTINCT FROM lag(DER_TYPE) OVER w AND DER_NAMEPLATE_RATING IS NOT DISTINCT FROM lag(DER_NAMEPLATE_RATING) OVER w AND DER_INTERCONNECTION_LOCATION IS NOT DISTINCT FROM lag(DER_INTERCONNECTION_LOCATION) OVER w AND INTERCONNECTION_COST IS NOT DISTINCT FROM lag(INTERCONNECTION_COST) OVER w THEN 'unchanged' ELSE 'changed' END AS kind FROM (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY DER_ID, delivery_period ORDER BY SERVICE_STREET_ADDRESS ASC NULLS LAST, DER_TYPE ASC NULLS LAST, DER_NAMEPLATE_RATING ASC NULLS LAST, DER_INTERCONNECTION_LOCATION ASC NULLS LAST, INTERCONNECTION_COST ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM utility_2_install_der WHERE DER_ID IS NOT NULL) WHERE rn = 1) WINDOW w AS (PARTITION BY DER_ID ORDER BY delivery_period)), pp AS (SELECT delivery_period, count(*) FILTER (WHERE kind='new') AS new_keys, count(*) FILTER (WHERE kind='changed') AS changed_keys, count(*) FILTER (WHERE kind='unchanged') AS unchanged_keys FROM k GROUP BY delivery_period) SELECT delivery_period, new_keys, changed_keys, unchanged_keys, coalesce(sum(new_keys) OVER (ORDER BY delivery_period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) - changed_keys - unchanged_keys AS not_redelivered FROM pp
