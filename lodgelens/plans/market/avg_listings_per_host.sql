-- uses: host_sizes
SELECT 'declared_sum' AS basis, avg(declared) AS avg_listings FROM host_sizes
UNION ALL
SELECT 'rows', avg(counted) FROM host_sizes
