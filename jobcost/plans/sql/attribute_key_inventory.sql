WITH rec AS (SELECT site, row_number() OVER () AS rid,
                    list_distinct(list_transform(list_filter(string_split(coalesce(col3, ''), ' '), lambda t: instr(t, '=') > 0),
                                                 lambda t: replace(lower(split_part(t, '=', 1)), '.', '_'))) AS keys
             FROM acct_log WHERE col1 = 'E'),
k AS (SELECT site, rid, unnest(keys) AS key FROM rec)
SELECT key, count(*) AS records, count(DISTINCT site) AS sites FROM k GROUP BY key
