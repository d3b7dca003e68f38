SELECT site, log_file, CAST(landed_at AS TIMESTAMP) AS landed_at, col0, col1, col2, col3, reasons FROM (
  SELECT *, list_filter([
      CASE WHEN NOT coalesce(regexp_full_match(col0, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                             AND try_strptime(col0, '%m/%d/%Y %H:%M:%S') IS NOT NULL, false) THEN 'bad_time' END,
      CASE WHEN col1 IS NULL OR col1 = '' THEN 'no_type' END,
      CASE WHEN col1 IS NOT NULL AND col1 <> '' AND col1 NOT IN ('Q', 'S', 'E', 'D', 'A', 'R') THEN 'unknown_type' END,
      CASE WHEN col2 IS NULL OR col2 = '' THEN 'no_job_id' END,
      CASE WHEN col3 IS NULL AND col1 IN ('Q', 'S', 'E', 'D') THEN 'no_detail' END,
      CASE WHEN col3 IS NOT NULL AND col3 <> ''
                AND len(list_filter(string_split(col3, ' '), lambda t: t = '' OR instr(t, '=') = 0)) > 0 THEN 'bad_token' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM acct_log)
WHERE len(reasons) > 0
