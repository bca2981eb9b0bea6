-- public holidays in the mail window of each week, the days from 35 to 62 days after its end
WITH weeks AS (SELECT DISTINCT CAST(date_trunc('week', purch_dt + 1) AS DATE) + 5 AS week_end FROM baskets),
days AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2016-01-01', DATE '2031-12-31', INTERVAL 1 DAY) t(d)),
parts AS (SELECT d, month(d) AS m, day(d) AS dd, dayofweek(d) AS w FROM days),
holidays AS (
  SELECT CASE w WHEN 6 THEN d - 1 WHEN 0 THEN d + 1 ELSE d END AS h FROM parts WHERE (m, dd) IN ((1, 1), (7, 4), (11, 11), (12, 25))
  UNION ALL
  SELECT d FROM parts
  WHERE w = 1 AND ((m IN (1, 2) AND dd BETWEEN 15 AND 21) OR (m = 5 AND dd > 24) OR (m = 9 AND dd < 8) OR (m = 10 AND dd BETWEEN 8 AND 14))
     OR w = 4 AND m = 11 AND dd BETWEEN 22 AND 28
)
SELECT week_end, CASE WHEN count(h) > 0 THEN 1 ELSE 0 END AS holiday, CAST(count(h) AS INTEGER) AS holidays, min(h) AS first_holiday
FROM weeks LEFT JOIN holidays ON h BETWEEN week_end + 35 AND week_end + 62
GROUP BY week_end
