-- one row per day of every whole Sunday-Saturday week spanning the basket dates
WITH span AS (
  SELECT min(purch_dt) - CAST(dayofweek(min(purch_dt)) AS INTEGER) AS lo, max(purch_dt) + CAST(6 - CAST(dayofweek(max(purch_dt)) AS INTEGER) AS INTEGER) AS hi FROM baskets
), days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span
)
SELECT day, day - CAST(dayofweek(day) AS INTEGER) AS week_start, day + CAST(6 - CAST(dayofweek(day) AS INTEGER) AS INTEGER) AS week_end,
       day + CAST(6 - CAST(dayofweek(day) AS INTEGER) AS INTEGER) - (7 * 3 + 6) AS lb_4, day + CAST(6 - CAST(dayofweek(day) AS INTEGER) AS INTEGER) - (7 * 7 + 6) AS lb_8,
       day + CAST(6 - CAST(dayofweek(day) AS INTEGER) AS INTEGER) - (7 * 11 + 6) AS lb_12, day + CAST(6 - CAST(dayofweek(day) AS INTEGER) AS INTEGER) - (7 * 25 + 6) AS lb_26,
       day + CAST(6 - CAST(dayofweek(day) AS INTEGER) AS INTEGER) - (7 * 51 + 6) AS lb_52
FROM days
