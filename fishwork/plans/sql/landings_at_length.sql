-- uses: landings_detail, port_length_samples, length_weight_relations
WITH landed AS (
  SELECT landing_year, ocean_code, specie_name, CAST(coalesce(sum(weight_t), 0) AS DECIMAL(38, 4)) AS landed_t
  FROM landings_detail GROUP BY ALL
),
measured AS (
  SELECT p.landing_year, p.ocean_code, p.specie_name, p.length_class, CAST(sum(p.count) AS BIGINT) AS n_measured,
         any_value(r.a) * pow(p.length_class, any_value(r.b)) AS unit_kg
  FROM port_length_samples p JOIN length_weight_relations r ON r.species_name = p.specie_name
  WHERE p.length_class > 0 AND p.count > 0
  GROUP BY p.landing_year, p.ocean_code, p.specie_name, p.length_class
),
samples AS (
  SELECT landing_year, ocean_code, specie_name, sum(n_measured * unit_kg) AS sample_kg FROM measured GROUP BY ALL
)
SELECT l.landing_year, l.ocean_code, l.specie_name, m.length_class, l.landed_t, m.n_measured, m.unit_kg,
       m.n_measured * 1000 * CAST(l.landed_t AS DOUBLE) / s.sample_kg AS n_landed
FROM landed l
LEFT JOIN samples s ON s.landing_year = l.landing_year AND s.ocean_code = l.ocean_code AND s.specie_name = l.specie_name
LEFT JOIN measured m ON m.landing_year = l.landing_year AND m.ocean_code = l.ocean_code AND m.specie_name = l.specie_name
