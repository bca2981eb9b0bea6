-- every buyer and active non-buyer for every spine week
WITH weeks AS (
  SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end
), pop AS (
  SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
  UNION
  SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90
)
SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks
