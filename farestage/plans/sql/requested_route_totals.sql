SELECT * FROM @daily_route_totals WHERE route_name IN (SELECT route_name FROM report_requests)
