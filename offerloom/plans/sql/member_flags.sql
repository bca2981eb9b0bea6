-- current member attributes and flags
WITH b AS (SELECT DISTINCT * FROM baskets), y AS (SELECT mbrshp_sid FROM b WHERE mbrshp_sid IS NOT NULL GROUP BY mbrshp_sid, year(purch_dt) HAVING sum(tot_sales_amt) > 500000)
SELECT m.mbrshp_sid, m.mbrshp_nbr, m.club_of_frequency,
  CASE WHEN m.mbrshp_type_id = 9 THEN 1 ELSE 0 END AS staff,
  CASE WHEN m.mbrshp_fee_inc = 0 AND upper(trim(m.mkt_cd)) = 'TRL' THEN 1 ELSE 0 END AS trial,
  CASE WHEN m.mbrshp_fee_inc IS NULL OR m.mbrshp_fee_inc = 0 THEN 'none' WHEN m.mbrshp_fee_inc < 100 THEN 'basic' ELSE 'premium' END AS fee_tier,
  CASE WHEN upper(trim(m.auto_rnwl_ind)) = 'Y' THEN 1 ELSE 0 END AS auto_renew,
  CASE WHEN starts_with(m.mbrshp_nbr, '99') OR m.mbrshp_sid IN (SELECT mbrshp_sid FROM y) THEN 1 ELSE 0 END AS dummy
FROM members m
