SELECT l_returnflag, l_linestatus, count(*) AS line_count, sum(l_quantity) AS sum_qty,
       sum(l_extendedprice) AS sum_base_price,
       sum(l_extendedprice * (1 - l_discount)) AS sum_disc_price,
       sum(l_extendedprice * (1 - l_discount) * (1 + l_tax)) AS sum_charge,
       avg(l_discount) AS avg_disc
FROM lineitem
WHERE l_shipdate < '2001-09-01'
GROUP BY ALL
