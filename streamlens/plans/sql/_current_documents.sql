SELECT * FROM addressed_records QUALIFY seq = max(seq) OVER (PARTITION BY email)
