SET mapreduce.job.reduces=8;

SELECT CAST(grouping(p_brand) + grouping(word) AS INT) AS level,
       p_brand,
       word,
       count(*) AS occurrences,
       count(DISTINCT p_partkey) AS part_count
FROM (
  SELECT p.p_partkey, p.p_brand, p.p_name
  FROM part p
  LEFT SEMI JOIN (
    SELECT DISTINCT l_partkey FROM lineitem WHERE l_returnflag = 'R' AND l_quantity >= ${hivevar:bulk}
  ) l ON l.l_partkey = p.p_partkey
) returned
LATERAL VIEW explode(split(p_name, ' ')) words AS word
WHERE word <> ''
GROUP BY p_brand, word WITH ROLLUP
DISTRIBUTE BY p_brand SORT BY p_brand, level, word;
