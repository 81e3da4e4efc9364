-- bronze_utility2_installed: the full result computed from the landing tables.
WITH b2i AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY der_id ORDER BY delivery_period DESC, service_street_address ASC NULLS LAST, der_type ASC NULLS LAST, der_nameplate_rating ASC NULLS LAST, der_interconnection_location ASC NULLS LAST, interconnection_cost ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT DER_ID AS der_id, SERVICE_STREET_ADDRESS AS service_street_address, DER_TYPE AS der_type, DER_NAMEPLATE_RATING AS der_nameplate_rating, DER_INTERCONNECTION_LOCATION AS der_interconnection_location, INTERCONNECTION_COST AS interconnection_cost, delivery_period, received_at FROM utility_2_install_der)) WHERE rn = 1)
SELECT * FROM b2i
