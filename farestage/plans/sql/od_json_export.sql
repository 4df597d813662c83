SELECT from_stage AS etd_from_stage_name, to_stage AS etd_to_stage_name, ticket_count
FROM @od_counts
