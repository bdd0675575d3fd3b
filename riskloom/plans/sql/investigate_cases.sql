WITH sifted AS (
    SELECT case_id, list(feature ORDER BY position) FILTER (verdict = 'kept') AS kept,
           count(*) FILTER (verdict <> 'kept') AS dropped
    FROM case_reasons GROUP BY case_id
)
SELECT case_id, IF(kept IS NULL, 'template', 'llm') AS generated_by,
       IF(answer IS NULL, 'unusable_reply', IF(kept IS NULL, 'no_grounded_reason', NULL)) AS fallback,
       IF(kept IS NULL,
          format('{} of {:,.2f} scored {:.1f}% by model {}, risk level {}.',
                 type, amount, 100 * shown_score, model_version, shown_level),
          answer ->> '$.summary') AS summary,
       coalesce(kept, [f.feature FOR f IN factors], []) AS reason_features,
       coalesce(dropped, 0)::INTEGER AS dropped_reasons
FROM case_replies LEFT JOIN sifted USING (case_id)
