-- uses: _docs
SELECT instancetype,
       coalesce(instr(lower(instancetype), '.') > 0
            AND NOT suffix(split_part(lower(instancetype), '.', 1), 'a')
            AND NOT suffix(split_part(lower(instancetype), '.', 1), 'n')
            AND NOT suffix(substr(lower(instancetype), instr(lower(instancetype), '.') + 1), 'metal')
            AND substr(lower(instancetype), 1, 1) IN ('c', 'm', 'r', 'p'), false) AS kept
FROM (SELECT DISTINCT instancetype FROM docs WHERE instancetype IS NOT NULL)
