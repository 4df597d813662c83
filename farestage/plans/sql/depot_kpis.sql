SELECT * EXCLUDE (bus_type_name, route_name, earning, kms)
FROM @kpi_rollup
WHERE group_level IN ('network', 'depot') AND n_tickets > 0
