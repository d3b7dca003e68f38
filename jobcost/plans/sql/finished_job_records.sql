SELECT site, col2 AS job_id, col3 AS detail, event_time,
       CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(day(event_time) AS INTEGER) AS day, CAST(hour(event_time) AS INTEGER) AS hour,
       md5(concat_ws(';', col0, col2, col3)) AS id
FROM (SELECT *, CASE WHEN regexp_full_match(col0, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(col0, '%m/%d/%Y %H:%M:%S') END AS event_time
      FROM acct_log WHERE col1 = 'E')
