-- membership record in force at each week end
WITH weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks), h AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mbrshp_sid, eff_dt ORDER BY mbrshp_hist_sid DESC) AS rn FROM member_history) WHERE rn = 1 AND exp_dt - eff_dt > 0), f AS (SELECT s.mbrshp_sid, s.week_end, h.eff_dt, h.mbrshp_stat_cd, h.mbrshp_exp_dt, h.mbrshp_rnwl_dt, h.mbrshp_fee_inc, h.rwds_mbr_ind, h.club_of_frequency, h.team_mbr_ind
  FROM spine s LEFT JOIN (SELECT s2.mbrshp_sid, s2.week_end, max(h2.eff_dt) AS e FROM spine s2 JOIN h h2 ON h2.mbrshp_sid = s2.mbrshp_sid AND h2.eff_dt <= s2.week_end GROUP BY ALL) m
    ON m.mbrshp_sid = s.mbrshp_sid AND m.week_end = s.week_end
  LEFT JOIN h ON h.mbrshp_sid = s.mbrshp_sid AND h.eff_dt = m.e WHERE s.week_end >= DATE '2018-07-07')
SELECT * FROM f
