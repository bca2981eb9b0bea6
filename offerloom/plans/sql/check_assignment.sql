-- validity checks of experiment 9008
WITH base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008),
v AS (
  SELECT 'one_cell' AS "check", (SELECT count(*) FROM (SELECT member FROM base GROUP BY member HAVING count(DISTINCT cell_id) > 1)) AS observed
  UNION ALL SELECT 'repeated_offer', (SELECT count(*) FROM (SELECT member, cpn_nbr FROM base WHERE cpn_nbr IS NOT NULL GROUP BY ALL HAVING count(DISTINCT slot_nbr) > 1))
  UNION ALL SELECT 'slot_count', (SELECT count(*) FROM (SELECT cell_id FROM (SELECT cell_id, member, count(DISTINCT slot_nbr) AS n FROM base GROUP BY ALL) GROUP BY cell_id HAVING count(DISTINCT n) > 1))
  UNION ALL SELECT 'unknown_offer', (SELECT count(*) FROM base WHERE cpn_nbr IS NOT NULL AND cpn_nbr NOT IN (SELECT cpn_nbr FROM offers WHERE experiment_id = 9008)))
SELECT "check", observed, CASE WHEN observed = 0 THEN 1 ELSE 0 END AS passed FROM v
