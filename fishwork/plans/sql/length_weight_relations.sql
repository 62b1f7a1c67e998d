SELECT species_name, count(*) AS n_measures,
       exp(regr_intercept(ln(kg), ln(cm))) AS a, regr_slope(ln(kg), ln(cm)) AS b,
       CASE WHEN min(kg) < max(kg) THEN pow(corr(ln(kg), ln(cm)), 2) END AS r2
FROM (
  SELECT DISTINCT measure_id, species_name, CAST(length_cm AS DOUBLE) AS cm, CAST(weight_kg AS DOUBLE) AS kg
  FROM seine_lengths WHERE length_cm > 0 AND weight_kg > 0
)
GROUP BY species_name
HAVING min(cm) < max(cm)
