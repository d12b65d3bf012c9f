WITH spans AS (
  SELECT o_orderkey, o_orderpriority, CAST(o_orderdate AS DATE) AS placed,
         CASE WHEN count(*) = count(l_shipdate) THEN CAST(max(l_shipdate) AS DATE) END AS shipped
  FROM orders LEFT JOIN lineitem ON l_orderkey = o_orderkey
  WHERE o_orderdate IS NOT NULL
  GROUP BY ALL
), calendar AS (
  SELECT CAST(unnest(generate_series(DATE '1995-01-01', DATE '2001-12-31', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT day, o_orderpriority, count(*) FILTER (placed = day) AS placed_orders,
       count(*) FILTER (placed <= day AND (shipped IS NULL OR day < shipped)) AS open_orders
FROM calendar, spans
GROUP BY ALL
