SELECT * FROM @rows_with_measures WHERE etd_amount >= 0 AND etd_kms >= 0
