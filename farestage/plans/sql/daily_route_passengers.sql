SELECT route_name, ticket_date, total_passengers FROM @daily_route_totals
