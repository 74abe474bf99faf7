WITH texts AS (
  SELECT feature_id, 'begin' AS field, "begin" AS t FROM layer_features
  UNION ALL SELECT feature_id, 'start', start FROM layer_features
  UNION ALL SELECT feature_id, 'end', "end" FROM layer_features
), cleaned AS (
  SELECT feature_id, field, replace(regexp_replace(t, '^\s+|\s+$', '', 'g'), ' ', 'T') AS t FROM texts
), cut AS (
  SELECT feature_id, field, regexp_replace(t, '(Z|[+-]\d{2}:\d{2})$', '') AS wall,
         regexp_extract(t, '(Z|[+-]\d{2}:\d{2})$') AS zone
  FROM cleaned
  WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?)?')
), parsed AS (
  SELECT feature_id, field, timezone('UTC', TRY_CAST(
           wall || substr('0000-00-00T00:00:00', length(wall) + 1) || CASE zone WHEN '' THEN 'Z' ELSE zone END
           AS TIMESTAMPTZ)) AS p
  FROM cut
), bounds AS (
  SELECT feature_id, coalesce(max(p) FILTER (field = 'begin'), max(p) FILTER (field = 'start')) AS b,
         coalesce(max(p) FILTER (field = 'end'), b) AS e
  FROM layer_features LEFT JOIN parsed USING (feature_id) GROUP BY feature_id
)
SELECT feature_id FROM bounds
WHERE (b IS NOT NULL OR e IS NOT NULL)
  AND (e IS NULL OR e >= TIMESTAMP '2031-05-12 08:00:00')
  AND (b IS NULL OR b <= TIMESTAMP '2031-05-12 09:00:00')
