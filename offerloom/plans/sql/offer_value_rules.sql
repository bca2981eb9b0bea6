-- value rules on the offer catalog
WITH o AS (SELECT DISTINCT * FROM offers)
SELECT 'required' AS "check", 'cpn_nbr' AS subject, CAST(count(*) - count(cpn_nbr) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN count(*) - count(cpn_nbr) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'required' AS "check", 'cpn_type' AS subject, CAST(count(*) - count(cpn_type) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN count(*) - count(cpn_type) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'required' AS "check", 'cpn_start' AS subject, CAST(count(*) - count(cpn_start) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN count(*) - count(cpn_start) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'required' AS "check", 'cpn_end' AS subject, CAST(count(*) - count(cpn_end) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN count(*) - count(cpn_end) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'start_before_end' AS "check", 'cpn_start,cpn_end' AS subject, CAST(count(CASE WHEN cpn_start > cpn_end THEN 1 END) AS DOUBLE) AS observed, CAST(0 AS DOUBLE) AS expected, CAST(CASE WHEN count(CASE WHEN cpn_start > cpn_end THEN 1 END) = 0 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_nbr' AS subject, CAST(count(DISTINCT cpn_nbr) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_nbr) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_type' AS subject, CAST(count(DISTINCT cpn_type) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_type) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'offer_id' AS subject, CAST(count(DISTINCT offer_id) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT offer_id) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_class_id' AS subject, CAST(count(DISTINCT cpn_class_id) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_class_id) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'self_funded_flag' AS subject, CAST(count(DISTINCT self_funded_flag) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT self_funded_flag) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_desc' AS subject, CAST(count(DISTINCT cpn_desc) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_desc) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_start' AS subject, CAST(count(DISTINCT cpn_start) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_start) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_end' AS subject, CAST(count(DISTINCT cpn_end) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_end) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_dollar_off' AS subject, CAST(count(DISTINCT cpn_dollar_off) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_dollar_off) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_qty_threshold' AS subject, CAST(count(DISTINCT cpn_qty_threshold) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_qty_threshold) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'cpn_dollar_threshold' AS subject, CAST(count(DISTINCT cpn_dollar_threshold) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT cpn_dollar_threshold) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'article_list' AS subject, CAST(count(DISTINCT article_list) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT article_list) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'ah5_list' AS subject, CAST(count(DISTINCT ah5_list) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT ah5_list) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'experiment_id' AS subject, CAST(count(DISTINCT experiment_id) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT experiment_id) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'hero_eligible' AS subject, CAST(count(DISTINCT hero_eligible) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT hero_eligible) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'backfill_eligible' AS subject, CAST(count(DISTINCT backfill_eligible) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT backfill_eligible) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'closure_window' AS subject, CAST(count(DISTINCT closure_window) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT closure_window) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'min_distribution' AS subject, CAST(count(DISTINCT min_distribution) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT min_distribution) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'max_distribution' AS subject, CAST(count(DISTINCT max_distribution) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT max_distribution) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'closure_priority' AS subject, CAST(count(DISTINCT closure_priority) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT closure_priority) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
UNION ALL SELECT 'constant' AS "check", 'equivalent_cpn_nbr' AS subject, CAST(count(DISTINCT equivalent_cpn_nbr) AS DOUBLE) AS observed, CAST(2 AS DOUBLE) AS expected, CAST(CASE WHEN count(DISTINCT equivalent_cpn_nbr) > 1 THEN 1 ELSE 0 END AS INTEGER) AS passed FROM o
