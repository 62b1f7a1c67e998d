-- uses: seine_target_samples, seine_bycatch_samples
WITH fish AS (
  SELECT sampling_year, ocean_code, specie_name, length, sum(count) AS fish
  FROM (SELECT * FROM seine_target_samples UNION ALL SELECT * FROM seine_bycatch_samples)
  WHERE length > 0 AND count > 0
  GROUP BY ALL
),
ranked AS (
  SELECT *, sum(fish) OVER (PARTITION BY sampling_year, ocean_code, specie_name ORDER BY length) AS upto,
         sum(fish) OVER (PARTITION BY sampling_year, ocean_code, specie_name) AS total
  FROM fish
)
SELECT sampling_year, ocean_code, specie_name, CAST(max(total) AS BIGINT) AS n_fish,
       CAST(min(length) FILTER (upto * 100 >= total * 5) AS DOUBLE) AS p05,
       CAST(min(length) FILTER (upto * 100 >= total * 50) AS DOUBLE) AS p50,
       CAST(min(length) FILTER (upto * 100 >= total * 95) AS DOUBLE) AS p95
FROM ranked
GROUP BY sampling_year, ocean_code, specie_name
