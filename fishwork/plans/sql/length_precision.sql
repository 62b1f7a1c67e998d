WITH fish AS (
  SELECT year(m.route_date) AS sampling_year, t.ocean_code, m.species_name AS specie_name, m.trip_id,
         CAST(round(m.length_cm, 0) AS DOUBLE) AS length, m.count
  FROM seine_lengths m
  JOIN observer_trips t ON t.trip_id = m.trip_id
  JOIN observer_vessels v ON v.vessel_id = t.vessel_id
  WHERE v.fleet_country IN (1, 41) AND t.ocean_code IS NOT NULL
    AND year(m.route_date) BETWEEN 2018 AND 2020 AND round(m.length_cm, 0) > 0 AND m.count > 0
),
means AS (
  SELECT sampling_year, ocean_code, specie_name, count(DISTINCT trip_id) AS n_trips,
         CAST(sum(count) AS BIGINT) AS n_fish, sum(length * count) / sum(count) AS mean_length
  FROM fish GROUP BY ALL
),
trips AS (
  SELECT f.sampling_year, f.ocean_code, f.specie_name, f.trip_id, sum((f.length - m.mean_length) * f.count) AS deviation
  FROM fish f JOIN means m USING (sampling_year, ocean_code, specie_name) GROUP BY ALL
),
errors AS (
  SELECT sampling_year, ocean_code, specie_name, sum(deviation * deviation) AS spread FROM trips GROUP BY ALL
)
SELECT sampling_year, ocean_code, specie_name, n_trips, n_fish, mean_length,
       CASE WHEN n_trips > 1 THEN sqrt(n_trips / (n_trips - 1) * spread) / n_fish END AS standard_error,
       CASE WHEN n_trips > 1 THEN 100 * sqrt(n_trips / (n_trips - 1) * spread) / n_fish / mean_length END AS cv_pct
FROM means JOIN errors USING (sampling_year, ocean_code, specie_name)
