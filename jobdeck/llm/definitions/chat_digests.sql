WITH turns AS (
  SELECT conv_id, coalesce(role, '') AS speaker, coalesce(text, '') AS said,
         row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, said) AS place
  FROM conversations
), framed AS (
  SELECT *, CASE WHEN speaker = lag(speaker) OVER (PARTITION BY conv_id ORDER BY place) THEN '<|im_sep|>'
                 ELSE '<|im_start|>' || replace(replace(speaker, '<|', '<|\'), chr(10), '<|n') || e'\n<|im_end|>\n'
            END AS frame
  FROM turns
)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(speaker || chr(10) || said || chr(10), '' ORDER BY place)) AS turns_sha256,
       coalesce(sum(length(said)) FILTER (speaker = 'assistant'), 0)::BIGINT AS loss_chars,
       sha256(coalesce(string_agg(said, '' ORDER BY place) FILTER (speaker = 'assistant'), '')) AS loss_sha256,
       sum(length(frame || replace(said, '<|', '<|\')))::BIGINT AS formatted_chars
FROM framed
GROUP BY conv_id
