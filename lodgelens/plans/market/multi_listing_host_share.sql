-- uses: host_sizes
SELECT *, n_multi / nullif(n_hosts, 0) AS share
FROM (
    SELECT 'declared_sum' AS basis, count(*) FILTER (declared > 1) AS n_multi,
           count(host_id) AS n_hosts
    FROM host_sizes
    UNION ALL
    SELECT 'rows', count(*) FILTER (counted > 1), count(host_id) FROM host_sizes)
