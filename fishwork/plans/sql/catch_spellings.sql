WITH rows AS (
  SELECT 'fleet' AS field, rfmo, fleet AS spelling, tonnes FROM catch_statistics
  UNION ALL
  SELECT 'species', rfmo, species, tonnes FROM catch_statistics
),
named AS (
  SELECT *, regexp_replace(lower(spelling), '[\s\x0B\x{85}\p{Z}\p{Cf}]', '', 'g') AS name FROM rows
),
usual AS (
  SELECT field, name, spelling AS usual_spelling
  FROM (SELECT field, name, spelling, count(*) AS n FROM named GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY field, name ORDER BY n DESC, spelling) = 1
)
SELECT field, rfmo, spelling, usual_spelling, count(*) AS n_records, CAST(coalesce(sum(tonnes), 0) AS DECIMAL(38, 4)) AS tonnes
FROM named JOIN usual USING (field, name)
WHERE spelling <> usual_spelling
GROUP BY ALL
