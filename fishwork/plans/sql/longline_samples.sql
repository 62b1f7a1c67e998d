WITH catches AS (
  SELECT c.*, t.ocean_code
  FROM longline_catches c
  JOIN observer_trips t ON c.trip_id = t.trip_id
  JOIN observer_vessels v ON t.vessel_id = v.vessel_id
  WHERE v.fleet_country IN (1, 41)
    AND year(c.hauling_end_at) IN (2018, 2019, 2020)
), by_size AS (
  SELECT *, unnest(CASE WHEN len(sizes) = 0 THEN [NULL::INTEGER] ELSE range(1, len(sizes) + 1) END) AS size_pos
  FROM catches
), by_weight AS (
  SELECT *, unnest(CASE WHEN len(weights) = 0 THEN [NULL::INTEGER] ELSE range(1, len(weights) + 1) END) AS weight_pos
  FROM by_size
)
SELECT
  catch_id,
  CAST(year(setting_end_at) AS INTEGER) AS setting_end_year,
  ocean_code,
  species_fao AS specie_code_fao,
  species_name AS specie_name,
  count,
  CASE WHEN size_pos IS NULL THEN NULL ELSE sizes[size_pos].size_cm END AS size,
  CASE WHEN size_pos IS NULL THEN NULL ELSE sizes[size_pos].size_type END AS size_type,
  CASE WHEN weight_pos IS NULL THEN NULL ELSE weights[weight_pos].weight_kg END AS weight,
  CASE WHEN weight_pos IS NULL THEN NULL ELSE weights[weight_pos].weight_type END AS weight_type,
  sex,
  maturity
FROM by_weight
