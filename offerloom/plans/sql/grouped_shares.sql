-- per cell flag shares
WITH base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008), b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines),
y AS (SELECT mbrshp_sid FROM b WHERE mbrshp_sid IS NOT NULL GROUP BY mbrshp_sid, year(purch_dt) HAVING sum(tot_sales_amt) > 500000),
mem AS (SELECT cell_id, member, min(inhome_date) AS d FROM base GROUP BY ALL),
fl AS (SELECT mbrshp_sid AS member, CASE WHEN mbrshp_type_id = 9 THEN 1 ELSE 0 END AS staff,
         CASE WHEN mbrshp_fee_inc = 0 AND upper(trim(mkt_cd)) = 'TRL' THEN 1 ELSE 0 END AS trial,
         CASE WHEN upper(trim(auto_rnwl_ind)) = 'Y' THEN 1 ELSE 0 END AS auto_renew,
         CASE WHEN upper(trim(rwds_mbr_ind)) = 'Y' THEN 1 ELSE 0 END AS rewards FROM members),
fd AS (SELECT DISTINCT b.mbrshp_sid AS member, b.purch_dt FROM l0 JOIN b USING (purch_hdr_id) WHERE l0.sales_ctgry_cd = '01'),
fu AS (SELECT DISTINCT mem.cell_id, mem.member FROM mem JOIN fd ON fd.member = mem.member AND fd.purch_dt >= mem.d - 364 AND fd.purch_dt < mem.d),
x AS (SELECT mem.cell_id, coalesce(fl.staff, 0) AS staff, coalesce(fl.trial, 0) AS trial, CASE WHEN fu.member IS NULL THEN 0 ELSE 1 END AS fuel,
        coalesce(fl.auto_renew, 0) AS auto_renew, coalesce(fl.rewards, 0) AS rewards
      FROM mem LEFT JOIN fl USING (member) LEFT JOIN fu ON fu.cell_id = mem.cell_id AND fu.member = mem.member)
SELECT * FROM (SELECT cell_id, avg(staff) AS staff, avg(trial) AS trial, avg(fuel) AS fuel, avg(auto_renew) AS auto_renew, avg(rewards) AS rewards FROM x GROUP BY cell_id) UNPIVOT (share FOR flag IN (staff, trial, fuel, auto_renew, rewards))
