-- one repeatable example per cell
WITH base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008),
per AS (SELECT cell_id, member, max(CASE WHEN pool_type = 'backfill' THEN 1 ELSE 0 END) AS has_fallback FROM base GROUP BY ALL)
SELECT cell_id, member, CAST(has_fallback AS INTEGER) AS has_fallback FROM
 (SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY has_fallback, sha256('42|' || CAST(member AS VARCHAR))) AS rk FROM per) WHERE rk = 1
