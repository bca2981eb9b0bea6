-- share of repeated keys per table
SELECT 'duplicates' AS "check", 'baskets:purch_hdr_id' AS subject, CAST((SELECT count(*) FROM (SELECT purch_hdr_id FROM baskets GROUP BY purch_hdr_id HAVING count(*) > 1)) / (SELECT count(*) FROM baskets) AS DOUBLE) AS observed, CAST(0.05 AS DOUBLE) AS expected, CAST(CASE WHEN (SELECT count(*) FROM (SELECT purch_hdr_id FROM baskets GROUP BY purch_hdr_id HAVING count(*) > 1)) / (SELECT count(*) FROM baskets) <= 0.05 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'duplicates' AS "check", 'basket_lines:purch_hdr_id,purch_dtl_id' AS subject, CAST((SELECT count(*) FROM (SELECT purch_hdr_id, purch_dtl_id FROM basket_lines GROUP BY purch_hdr_id, purch_dtl_id HAVING count(*) > 1)) / (SELECT count(*) FROM basket_lines) AS DOUBLE) AS observed, CAST(0.05 AS DOUBLE) AS expected, CAST(CASE WHEN (SELECT count(*) FROM (SELECT purch_hdr_id, purch_dtl_id FROM basket_lines GROUP BY purch_hdr_id, purch_dtl_id HAVING count(*) > 1)) / (SELECT count(*) FROM basket_lines) <= 0.05 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'duplicates' AS "check", 'payments:purch_hdr_id,purch_pymt_seq_id' AS subject, CAST((SELECT count(*) FROM (SELECT purch_hdr_id, purch_pymt_seq_id FROM payments GROUP BY purch_hdr_id, purch_pymt_seq_id HAVING count(*) > 1)) / (SELECT count(*) FROM payments) AS DOUBLE) AS observed, CAST(0.05 AS DOUBLE) AS expected, CAST(CASE WHEN (SELECT count(*) FROM (SELECT purch_hdr_id, purch_pymt_seq_id FROM payments GROUP BY purch_hdr_id, purch_pymt_seq_id HAVING count(*) > 1)) / (SELECT count(*) FROM payments) <= 0.05 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'duplicates' AS "check", 'members:mbrshp_sid' AS subject, CAST((SELECT count(*) FROM (SELECT mbrshp_sid FROM members GROUP BY mbrshp_sid HAVING count(*) > 1)) / (SELECT count(*) FROM members) AS DOUBLE) AS observed, CAST(0.05 AS DOUBLE) AS expected, CAST(CASE WHEN (SELECT count(*) FROM (SELECT mbrshp_sid FROM members GROUP BY mbrshp_sid HAVING count(*) > 1)) / (SELECT count(*) FROM members) <= 0.05 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'duplicates' AS "check", 'member_history:mbrshp_sid,eff_dt' AS subject, CAST((SELECT count(*) FROM (SELECT mbrshp_sid, eff_dt FROM member_history GROUP BY mbrshp_sid, eff_dt HAVING count(*) > 1)) / (SELECT count(*) FROM member_history) AS DOUBLE) AS observed, CAST(0.05 AS DOUBLE) AS expected, CAST(CASE WHEN (SELECT count(*) FROM (SELECT mbrshp_sid, eff_dt FROM member_history GROUP BY mbrshp_sid, eff_dt HAVING count(*) > 1)) / (SELECT count(*) FROM member_history) <= 0.05 THEN 1 ELSE 0 END AS INTEGER) AS passed
