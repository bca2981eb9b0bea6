-- one row per mailed member of experiment 9008
WITH a AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008 AND mail_flag = 1),
m AS (SELECT DISTINCT mbrshp_sid, mbrshp_nbr FROM members),
x AS (SELECT member, min(cell_id) AS cell_id, min(CASE WHEN slot_nbr = 1 THEN cpn_nbr END) AS slot_1, min(CASE WHEN slot_nbr = 2 THEN cpn_nbr END) AS slot_2, min(CASE WHEN slot_nbr = 3 THEN cpn_nbr END) AS slot_3, min(CASE WHEN slot_nbr = 4 THEN cpn_nbr END) AS slot_4, min(CASE WHEN slot_nbr = 5 THEN cpn_nbr END) AS slot_5, min(CASE WHEN slot_nbr = 6 THEN cpn_nbr END) AS slot_6, min(CASE WHEN slot_nbr = 7 THEN cpn_nbr END) AS slot_7, min(CASE WHEN slot_nbr = 8 THEN cpn_nbr END) AS slot_8, min(CASE WHEN slot_nbr = 9 THEN cpn_nbr END) AS slot_9, min(CASE WHEN slot_nbr = 10 THEN cpn_nbr END) AS slot_10 FROM a GROUP BY member)
SELECT x.member, m.mbrshp_nbr, x.cell_id, x.slot_1, x.slot_2, x.slot_3, x.slot_4, x.slot_5, x.slot_6, x.slot_7, x.slot_8, x.slot_9, x.slot_10,
  CAST((CASE WHEN x.slot_1 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_2 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_3 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_4 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_5 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_6 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_7 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_8 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_9 IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN x.slot_10 IS NOT NULL THEN 1 ELSE 0 END) AS INTEGER) AS slot_count
FROM x LEFT JOIN m ON m.mbrshp_sid = x.member
