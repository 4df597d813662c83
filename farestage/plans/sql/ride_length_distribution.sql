SELECT
    route_name,
    count(*) AS n_tickets,
    avg(etd_kms) AS mean_kms,
    quantile_cont(etd_kms, 0.25) AS p25_kms,
    quantile_cont(etd_kms, 0.5) AS median_kms,
    quantile_cont(etd_kms, 0.75) AS p75_kms,
    quantile_cont(etd_kms, 0.95) AS p95_kms,
    max(etd_kms) AS max_kms
FROM @ticket_facts
WHERE route_name IS NOT NULL AND isfinite(etd_kms)
GROUP BY 1
