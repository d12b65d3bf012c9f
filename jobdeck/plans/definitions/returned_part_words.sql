SELECT CAST(grouping(p_brand) + grouping(word) AS INT) AS level, p_brand, word, count(*) AS occurrences,
       count(DISTINCT p_partkey) AS part_count
FROM (SELECT *, unnest(regexp_extract_all(p_name, '[^ ]+')) AS word FROM part)
WHERE p_partkey IN (SELECT l_partkey FROM lineitem WHERE l_returnflag = 'R' AND l_quantity >= 45)
GROUP BY ROLLUP (p_brand, word)
HAVING count(*) > 0
