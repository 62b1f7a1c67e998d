-- uses: seine_target_samples, seine_bycatch_samples
WITH samples AS (
  SELECT 'target' AS source, * FROM seine_target_samples
  UNION ALL
  SELECT 'nontarget' AS source, * FROM seine_bycatch_samples
), grouped AS (
  SELECT
    source, sampling_year, ocean_code, specie_name,
    bool_or(length IS NOT NULL AND length <> 0) AS any_length,
    bool_or(weight IS NOT NULL AND weight <> 0) AS any_weight,
    bool_or(sex IN ('Male', 'Female', 'Juvenile')) AS any_sex,
    CASE WHEN count(count) FILTER (WHERE length <> 0) = count(*) FILTER (WHERE length <> 0)
      THEN sum(count) FILTER (WHERE length <> 0) END AS length_n,
    CASE WHEN count(count) = count(*) THEN sum(count) END AS weight_n,
    CASE WHEN count(count) FILTER (WHERE sex IN ('Male', 'Female', 'Juvenile')) = count(*) FILTER (WHERE sex IN ('Male', 'Female', 'Juvenile'))
      THEN sum(count) FILTER (WHERE sex IN ('Male', 'Female', 'Juvenile')) END AS sex_n
  FROM samples
  WHERE sampling_year IS NOT NULL AND ocean_code IS NOT NULL AND specie_name IS NOT NULL
  GROUP BY source, sampling_year, ocean_code, specie_name
)
SELECT source, sampling_year, ocean_code, specie_name, 'Length' AS variable, CAST(length_n AS BIGINT) AS n FROM grouped WHERE any_length
UNION ALL
SELECT source, sampling_year, ocean_code, specie_name, 'Weight', CAST(weight_n AS BIGINT) FROM grouped WHERE any_weight
UNION ALL
SELECT source, sampling_year, ocean_code, specie_name, 'Sex', CAST(sex_n AS BIGINT) FROM grouped WHERE any_sex
