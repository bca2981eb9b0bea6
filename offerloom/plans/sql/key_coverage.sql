-- key coverage of lines and payments against baskets
SELECT 'equal' AS "check", 'basket_lines>baskets' AS subject, CAST(((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) + (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL))) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN ((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) + (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL))) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'subset' AS "check", 'basket_lines>baskets' AS subject, CAST((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'overlap' AS "check", 'basket_lines>baskets' AS subject, CAST(((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) / (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL))) AS DOUBLE) AS observed, CAST(0.75 AS DOUBLE) AS expected, CAST(CASE WHEN ((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) / (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM basket_lines WHERE purch_hdr_id IS NOT NULL))) >= 0.75 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'equal' AS "check", 'payments>baskets' AS subject, CAST(((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) + (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL))) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN ((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) + (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL))) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'subset' AS "check", 'payments>baskets' AS subject, CAST((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id NOT IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed
UNION ALL SELECT 'overlap' AS "check", 'payments>baskets' AS subject, CAST(((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) / (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL))) AS DOUBLE) AS observed, CAST(0.75 AS DOUBLE) AS expected, CAST(CASE WHEN ((SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL) WHERE purch_hdr_id IN (SELECT DISTINCT purch_hdr_id FROM baskets WHERE purch_hdr_id IS NOT NULL)) / (SELECT count(*) FROM (SELECT DISTINCT purch_hdr_id FROM payments WHERE purch_hdr_id IS NOT NULL))) >= 0.75 THEN 1 ELSE 0 END AS INTEGER) AS passed
