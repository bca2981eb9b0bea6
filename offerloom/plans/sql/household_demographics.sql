-- household-head age and income for free supplementary members
SELECT m.mbrshp_sid, m.hh_sid,
  CASE WHEN m.pri_supp_fhh_ind = 2 AND h.mbrshp_sid IS NOT NULL THEN h.member_age ELSE m.member_age END AS age,
  CASE WHEN m.pri_supp_fhh_ind = 2 AND h.mbrshp_sid IS NOT NULL THEN h.household_income ELSE m.household_income END AS income,
  count(*) OVER (PARTITION BY m.hh_sid) AS household_size
FROM members m LEFT JOIN members h ON h.mbrshp_sid = m.mbr_prmry_sid
