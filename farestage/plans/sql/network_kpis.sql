SELECT
    if(kms > 0, (earning / 1.5) / (kms * 40), 0) AS load_factor,
    earning / 1.5 AS passenger_kilometers,
    kms * 40 AS capacity_kilometers,
    if(kms > 0, earning / kms, 0) AS earning_per_km
FROM @network_totals
