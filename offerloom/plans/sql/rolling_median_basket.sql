-- median daily spend over the trailing year
WITH b AS (SELECT DISTINCT * FROM baskets), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks),
d AS (SELECT mbrshp_sid, purch_dt, sum(tot_sales_amt) AS v FROM b WHERE mbrshp_sid IS NOT NULL GROUP BY ALL)
SELECT s.mbrshp_sid, s.week_end, coalesce(median(d.v), 0) AS median_basket
FROM spine s LEFT JOIN d ON d.mbrshp_sid = s.mbrshp_sid AND d.purch_dt > s.week_end - 364 AND d.purch_dt <= s.week_end
WHERE s.week_end >= DATE '2018-07-07' GROUP BY ALL
