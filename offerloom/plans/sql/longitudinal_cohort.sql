-- returning and new members of repeated test 701
WITH h AS (SELECT DISTINCT member, longitudinal_id FROM past_assignments WHERE longitudinal_id IS NOT NULL),
past AS (SELECT member, CAST(max(CASE WHEN longitudinal_id <> 701 THEN 1 ELSE 0 END) AS INTEGER) AS conflict FROM h GROUP BY member HAVING max(CASE WHEN longitudinal_id = 701 THEN 1 ELSE 0 END) = 1)
SELECT member, 'past' AS kind, conflict FROM past
UNION ALL SELECT DISTINCT mbrshp_sid, 'new', 0 FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' AND mbrshp_sid NOT IN (SELECT member FROM h)
