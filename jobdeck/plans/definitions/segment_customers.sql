SELECT c_custkey, c_name, c_acctbal, n_name, r_name
FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey LEFT JOIN region ON r_regionkey = n_regionkey
WHERE c_mktsegment = 'BUILDING' AND c_acctbal >= 1000
