-- repeatable 10% member sample
WITH k AS (SELECT DISTINCT mbrshp_sid FROM members), n AS (SELECT CAST(ceil(0.1 * count(*)) AS BIGINT) AS n FROM k)
SELECT mbrshp_sid FROM (SELECT mbrshp_sid, row_number() OVER (ORDER BY (CAST(('0x' || substr(sha256('42|' || CAST(mbrshp_sid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0), mbrshp_sid) AS rn FROM k), n WHERE rn <= n.n
