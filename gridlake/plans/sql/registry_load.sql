-- registry_load: the full result computed from the landing tables.
SELECT id, utility_name FROM utility_list WHERE active_status = 1
