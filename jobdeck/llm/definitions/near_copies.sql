-- uses: document_words
WITH RECURSIVE shingles AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(lowered[place:place + 4], ' ') FOR place IN places]) AS shingle
  FROM (SELECT *, range(1, greatest(len(lowered) - 3, 2)) AS places FROM document_words WHERE len(lowered) > 0)
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
  SELECT one.doc_id, other.doc_id AS partner
  FROM sized one JOIN sized other USING (shingle)
  GROUP BY one.doc_id, other.doc_id, one.size, other.size
  HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
), reached AS (
  SELECT doc_id, doc_id AS partner FROM documents
  UNION
  SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(partner) AS component_id, doc_id = min(partner) AS kept
FROM reached
GROUP BY doc_id
