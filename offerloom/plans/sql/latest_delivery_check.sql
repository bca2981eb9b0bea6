-- newest delivery on or before 2019-07-01
SELECT t AS table_name, latest, CAST(DATE '2019-07-01' - latest AS INTEGER) AS age_days,
  CASE WHEN latest IS NOT NULL AND DATE '2019-07-01' - latest <= 7 THEN 1 ELSE 0 END AS fresh
FROM (SELECT 'baskets' AS t, max(feed_dt) AS latest FROM baskets WHERE feed_dt <= DATE '2019-07-01'
      UNION ALL SELECT 'basket_lines', max(feed_dt) FROM basket_lines WHERE feed_dt <= DATE '2019-07-01')
