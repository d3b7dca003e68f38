-- uses: _jobs, _card, _est
SELECT (SELECT count(*) FROM acct_log) AS raw_rows,
       (SELECT count(*) FROM jobs) AS job_rows,
       (SELECT count(*) FROM jobs WHERE num_gpus > 0) AS gpu_jobs,
       (SELECT count(*) FROM jobs WHERE num_gpus = 0) AS cpu_jobs,
       (SELECT count(*) FROM card WHERE region = 'nw-east-1') AS offers,
       (SELECT count(*) FROM card WHERE region = 'nw-east-1' AND instancetype LIKE 'p%') AS gpu_offers,
       (SELECT count(*) FROM jobs WHERE num_gpus = 0) * (SELECT count(*) FROM card WHERE region = 'nw-east-1') AS cpu_pairs,
       (SELECT count(*) FROM jobs WHERE num_gpus > 0) * (SELECT count(*) FROM card WHERE region = 'nw-east-1' AND instancetype LIKE 'p%') AS gpu_pairs,
       (SELECT count(*) FROM est) AS priced
