-- highest version per member and effective date, positive intervals only
SELECT mbrshp_sid, eff_dt, exp_dt, mbrshp_stat_cd, mbrshp_exp_dt, mbrshp_rnwl_dt, mbrshp_fee_inc, rwds_mbr_ind, rwds_mbr_enr_dt, club_of_frequency, team_mbr_ind
FROM (SELECT *, row_number() OVER (PARTITION BY mbrshp_sid, eff_dt ORDER BY mbrshp_hist_sid DESC) AS rn FROM member_history)
WHERE rn = 1 AND exp_dt - eff_dt > 0
