-- repeatable test and control labels
SELECT mbrshp_sid, CASE WHEN (CAST(('0x' || substr(sha256('42|' || CAST(mbrshp_sid AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0) < 0.9 THEN 'test' ELSE 'control' END AS label FROM (SELECT DISTINCT mbrshp_sid FROM members)
