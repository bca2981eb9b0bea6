-- three qualifying views per distinct line
SELECT purch_hdr_id, purch_dtl_id,
  CASE WHEN sales_ctgry_cd = '03' AND sales_qty > 0 AND qty_in_units > 0 THEN 1 ELSE 0 END AS instore_no_return,
  CASE WHEN extended_prc_amt > 0 AND qty_in_units > 0 AND mc_cd IS NOT NULL AND mc_cd NOT IN ('990000101', '990000102') THEN 1 ELSE 0 END AS positive_merch,
  CASE WHEN sales_ctgry_cd = '03' AND mc_cd IS NOT NULL AND mc_cd NOT IN ('990000101', '990000102') AND sales_qty > 0 THEN 1 ELSE 0 END AS trip_line
FROM (SELECT DISTINCT * FROM basket_lines)
