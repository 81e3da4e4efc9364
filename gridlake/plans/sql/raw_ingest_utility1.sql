-- raw_ingest_utility1: the full result computed from the landing tables.
SELECT *, split_part(delivery_period,'-',1) AS year_of_data, CAST(CAST(split_part(delivery_period,'-',2) AS INTEGER) AS VARCHAR) AS month_of_data, '2025-02-28 14:51:28.221227' AS processed_timestamp FROM utility_1_circuits
