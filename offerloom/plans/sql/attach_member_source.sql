-- assigned slots of the experiment with the census tract row of each member whose text has the smallest hash
WITH base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008),
src AS (
  SELECT *, row_number() OVER (
    PARTITION BY mbrshp_sid
    ORDER BY sha256(concat_ws('||', CAST(mbrshp_sid AS VARCHAR), coalesce(tract_cd, '__null__'), coalesce(CAST("cluster" AS VARCHAR), '__null__'),
                              coalesce(strftime(update_dt, '%Y-%m-%d'), '__null__')))
  ) AS rn
  FROM member_tracts
)
SELECT b.member, b.slot_nbr, b.cpn_nbr, s.tract_cd, coalesce(s."cluster", 0) AS "cluster", s.update_dt
FROM base b LEFT JOIN src s ON s.mbrshp_sid = b.member AND s.rn = 1
