-- The typed job table (without the attrs map) from the accounting log.
WITH rec AS (
    SELECT site, col2 AS job_id, col3 AS detail,
           CASE WHEN regexp_full_match(col0, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(col0, '%m/%d/%Y %H:%M:%S') END AS event_time,
           md5(concat_ws(';', col0, col2, col3)) AS id,
           list_filter(string_split(coalesce(col3, ''), ' '), lambda t: instr(t, '=') > 0) AS tok,
           list_filter(string_split(coalesce(col3, ''), ' '),
                       lambda t: instr(t, '=') > 0 AND split_part(t, '=', 1) = 'Resource_List.nodes') AS ntok
    FROM acct_log WHERE col1 = 'E'
), kv AS (
    SELECT *, list_transform(tok, lambda t: {'k': replace(lower(split_part(t, '=', 1)), '.', '_'),
                                        'v': split_part(t, '=', 2)}) AS kvs
    FROM rec
), attr AS (
    SELECT site, job_id, id, event_time,
           CASE WHEN len(ntok) > 0 THEN substr(ntok[-1], instr(ntok[-1], '=') + 1) END AS r,
           list_filter(kvs, lambda e: e.k = 'user')[-1].v AS a_user,
           list_filter(kvs, lambda e: e.k = 'group')[-1].v AS a_group,
           list_filter(kvs, lambda e: e.k = 'jobname')[-1].v AS a_jobname,
           list_filter(kvs, lambda e: e.k = 'queue')[-1].v AS a_queue,
           list_filter(kvs, lambda e: e.k = 'owner')[-1].v AS a_owner,
           list_filter(kvs, lambda e: e.k = 'exit_status')[-1].v AS a_exit,
           list_filter(kvs, lambda e: e.k = 'qtime')[-1].v AS a_qtime,
           list_filter(kvs, lambda e: e.k = 'start')[-1].v AS a_start,
           list_filter(kvs, lambda e: e.k = 'ctime')[-1].v AS a_ctime,
           list_filter(kvs, lambda e: e.k = 'etime')[-1].v AS a_etime,
           list_filter(kvs, lambda e: e.k = 'end')[-1].v AS a_end,
           list_filter(kvs, lambda e: e.k = 'resource_list_nodect')[-1].v AS a_nodect,
           list_filter(kvs, lambda e: e.k = 'resources_used_walltime')[-1].v AS a_wall,
           list_filter(kvs, lambda e: e.k = 'resources_used_cput')[-1].v AS a_cput,
           list_filter(kvs, lambda e: e.k = 'resources_used_mem')[-1].v AS a_mem,
           list_filter(kvs, lambda e: e.k = 'resource_list_walltime')[-1].v AS a_req_wall,
           list_filter(kvs, lambda e: e.k = 'exec_host')[-1].v AS a_exec_host,
           list_filter(kvs, lambda e: e.k = 'depend')[-1].v AS a_depend
    FROM kv
), dur AS (
    SELECT *,
        CASE WHEN a_wall IS NULL OR a_wall = '' THEN 0
             WHEN regexp_full_match(a_wall, '([0-9]+-)?[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)*') THEN
               CAST(trunc(
                 (CASE WHEN instr(a_wall, '-') > 0 THEN CAST(split_part(a_wall, '-', 1) AS DECIMAL(15,0)) ELSE 0 END) * 86400
                 + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_wall, '-') > 0 THEN split_part(a_wall, '-', 2) ELSE a_wall END, ':'))[1] AS DECIMAL(24,9)), 0)
                 + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_wall, '-') > 0 THEN split_part(a_wall, '-', 2) ELSE a_wall END, ':'))[2] AS DECIMAL(24,9)), 0) * 60
                 + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_wall, '-') > 0 THEN split_part(a_wall, '-', 2) ELSE a_wall END, ':'))[3] AS DECIMAL(24,9)), 0) * 3600
               ) AS BIGINT) END AS walltime_secs,
        CASE WHEN a_cput IS NULL OR a_cput = '' THEN 0
             WHEN regexp_full_match(a_cput, '([0-9]+-)?[0-9]+(\.[0-9]+)?(:[0-9]+(\.[0-9]+)?)*') THEN
               CAST(trunc(
                 (CASE WHEN instr(a_cput, '-') > 0 THEN CAST(split_part(a_cput, '-', 1) AS DECIMAL(15,0)) ELSE 0 END) * 86400
                 + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_cput, '-') > 0 THEN split_part(a_cput, '-', 2) ELSE a_cput END, ':'))[1] AS DECIMAL(24,9)), 0)
                 + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_cput, '-') > 0 THEN split_part(a_cput, '-', 2) ELSE a_cput END, ':'))[2] AS DECIMAL(24,9)), 0) * 60
                 + coalesce(TRY_CAST(list_reverse(string_split(CASE WHEN instr(a_cput, '-') > 0 THEN split_part(a_cput, '-', 2) ELSE a_cput END, ':'))[3] AS DECIMAL(24,9)), 0) * 3600
               ) AS BIGINT) END AS cpu_time,
        CASE WHEN regexp_full_match(trim(a_nodect), '[+-]?[0-9]+') THEN TRY_CAST(trim(a_nodect) AS INTEGER) END AS node_ct,
        string_split(r, ':') AS segs,
        CASE WHEN a_mem IS NULL OR a_mem = '' THEN NULL
             WHEN regexp_full_match(trim(substr(a_mem, 1, greatest(length(a_mem) - 2, 0))), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
             THEN CAST(ceil(TRY_CAST(trim(substr(a_mem, 1, greatest(length(a_mem) - 2, 0))) AS DECIMAL(38,10))) AS HUGEINT) END AS mem_kb
    FROM attr
), req AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(segs[1]), '[+-]?[0-9]+') THEN TRY_CAST(trim(segs[1]) AS INTEGER) END AS req_nodes
    FROM dur
)
SELECT site, job_id, id, 'E' AS job_status, r AS node_request, req_nodes, a_mem AS mem_raw, a_req_wall, a_exec_host, a_depend,
       CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       CAST(day(event_time) AS INTEGER) AS day, CAST(hour(event_time) AS INTEGER) AS hour,
       a_user AS user, a_group AS group_name, a_jobname AS job_name, a_queue AS queue, a_owner AS owner,
       CASE WHEN regexp_full_match(trim(a_exit), '[+-]?[0-9]+') THEN TRY_CAST(trim(a_exit) AS INTEGER) END AS exit_status,
       walltime_secs, cpu_time,
       CAST(CASE WHEN a_mem IS NULL OR a_mem = '' THEN 1
                 WHEN mem_kb >= 0 THEN (mem_kb + 999999) // 1000000
                 ELSE -((-mem_kb) // 1000000) END AS BIGINT) AS mem_gb,
       node_ct,
       CAST(CASE WHEN r IS NULL THEN NULL
                 WHEN segs[2] IS NOT NULL AND instr(segs[2], '=') > 0 THEN
                      CASE WHEN regexp_full_match(trim(substr(segs[2], instr(segs[2], '=') + 1)), '[+-]?[0-9]+')
                           THEN TRY_CAST(trim(substr(segs[2], instr(segs[2], '=') + 1)) AS INTEGER) END
                 ELSE 4 * req_nodes END AS INTEGER) AS num_cpus,
       CASE WHEN r IS NULL THEN NULL WHEN len(segs) >= 3 THEN 1 ELSE 0 END AS num_gpus,
       CASE WHEN r IS NOT NULL THEN segs[3] END AS gpu_type,
       CASE WHEN regexp_full_match(trim(a_qtime), '[+-]?[0-9]+') THEN TRY_CAST(trim(a_qtime) AS BIGINT) END AS queued_time,
       CASE WHEN regexp_full_match(trim(a_start), '[+-]?[0-9]+') THEN TRY_CAST(trim(a_start) AS BIGINT) END AS start_time,
       CASE WHEN regexp_full_match(trim(a_ctime), '[+-]?[0-9]+') THEN TRY_CAST(trim(a_ctime) AS BIGINT) END AS created_time,
       CASE WHEN regexp_full_match(trim(a_etime), '[+-]?[0-9]+') THEN TRY_CAST(trim(a_etime) AS BIGINT) END AS etime,
       CASE WHEN regexp_full_match(trim(a_end), '[+-]?[0-9]+') THEN TRY_CAST(trim(a_end) AS BIGINT) END AS end_time,
       CAST(node_ct AS BIGINT) * CAST(CASE WHEN r IS NULL THEN NULL
                 WHEN segs[2] IS NOT NULL AND instr(segs[2], '=') > 0 THEN
                      CASE WHEN regexp_full_match(trim(substr(segs[2], instr(segs[2], '=') + 1)), '[+-]?[0-9]+')
                           THEN TRY_CAST(trim(substr(segs[2], instr(segs[2], '=') + 1)) AS INTEGER) END
                 ELSE 4 * req_nodes END AS BIGINT) AS num_cores,
       CAST(CAST((walltime_secs * 5 + 9) // 18 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(12,3)) AS walltime_hrs,
       CAST(CAST((cpu_time * 5 + 9) // 18 AS DECIMAL(18,0)) * 0.001 AS DECIMAL(12,3)) AS cpu_time_hrs
FROM req
