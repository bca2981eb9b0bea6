-- share of mails opened among those sent in the trailing year
WITH weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks), em AS (SELECT DISTINCT mbrshp_nbr, mbrshp_sid FROM members), ee AS (SELECT e.*, em.mbrshp_sid FROM (SELECT DISTINCT * FROM email_events) e JOIN em ON CASE WHEN regexp_full_match(trim(e.mbrshp_nbr), '[0-9]{1,11}') THEN lpad(trim(e.mbrshp_nbr), 11, '0') END = em.mbrshp_nbr),
x AS (SELECT s.mbrshp_sid, s.week_end, count(ee.mail_id) AS sent,
        count(CASE WHEN ee.total_open > 0 AND ee.first_open_dt <= s.week_end THEN 1 END) AS opened
      FROM spine s LEFT JOIN ee ON ee.mbrshp_sid = s.mbrshp_sid AND ee.first_send_dt > s.week_end - 364 AND ee.first_send_dt <= s.week_end
      WHERE s.week_end >= DATE '2018-07-07' GROUP BY ALL)
SELECT mbrshp_sid, week_end, sent, opened, CASE WHEN sent > 0 THEN CAST(opened AS DOUBLE) / sent ELSE 0 END AS open_rate FROM x
