SELECT DISTINCT *,
       CASE WHEN stop_reason = 'complete' AND json_valid(reply) THEN
           CASE WHEN json_type(reply) = 'OBJECT' THEN reply END END AS answer
FROM case_drafts
