-- bronze_utility2_planned: the full result computed from the landing tables.
WITH b2p AS (SELECT * EXCLUDE (rn), '2025-02-28 14:51:28.221227' AS processed_timestamp FROM (SELECT *, row_number() OVER (PARTITION BY interconnection_queue_request_id ORDER BY delivery_period DESC, der_type ASC NULLS LAST, der_nameplate_rating ASC NULLS LAST, inverter_nameplate_rating ASC NULLS LAST, planned_installation_date ASC NULLS LAST, der_status ASC NULLS LAST, der_status_rationale ASC NULLS LAST, total_mw_for_substation ASC NULLS LAST, interconnection_queue_position ASC NULLS LAST, der_interconnection_location ASC NULLS LAST, received_at ASC NULLS LAST) AS rn FROM (SELECT DER_TYPE AS der_type, DER_NAMEPLATE_RATING AS der_nameplate_rating, INVERTER_NAMEPLATE_RATING AS inverter_nameplate_rating, PLANNED_INSTALLATION_DATE AS planned_installation_date, DER_STATUS AS der_status, DER_STATUS_RATIONALE AS der_status_rationale, TOTAL_MW_FOR_SUBSTATION AS total_mw_for_substation, INTERCONNECTION_QUEUE_REQUEST_ID AS interconnection_queue_request_id, INTERCONNECTION_QUEUE_POSITION AS interconnection_queue_position, DER_INTERCONNECTION_LOCATION AS der_interconnection_location, delivery_period, received_at FROM utility_2_planned_der)) WHERE rn = 1)
SELECT * FROM b2p
