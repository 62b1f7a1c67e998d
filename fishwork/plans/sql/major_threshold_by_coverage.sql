-- uses: stocks_rows, major_stocks
WITH rule_levels AS (
  SELECT DISTINCT threshold_rule FROM major_stocks WHERE threshold_rule IS NOT NULL
), coverage_levels AS (
  SELECT DISTINCT length_covered FROM major_stocks WHERE length_covered IS NOT NULL
)
SELECT
  r.threshold_rule,
  c.length_covered,
  (SELECT count(*) FROM major_stocks s WHERE s.threshold_rule = r.threshold_rule AND s.length_covered = c.length_covered) AS n
FROM rule_levels r CROSS JOIN coverage_levels c
