-- retained, dropped and added members against the previous wave
WITH a AS (SELECT DISTINCT member, experiment_id FROM past_assignments WHERE experiment_id <= 9008),
p AS (SELECT member, max(CASE WHEN experiment_id = 9008 THEN 1 ELSE 0 END) AS c, max(CASE WHEN experiment_id = 9007 THEN 1 ELSE 0 END) AS pr, count(*) AS n FROM a GROUP BY member)
SELECT sum(c) AS current_members, sum(pr) AS previous_members, count(CASE WHEN c = 1 AND pr = 1 THEN 1 END) AS retained,
  count(CASE WHEN c = 0 AND pr = 1 THEN 1 END) AS dropped, count(CASE WHEN c = 1 AND pr = 0 THEN 1 END) AS added, count(CASE WHEN n >= 2 THEN 1 END) AS touches FROM p
