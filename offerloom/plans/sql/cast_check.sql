-- numeric text columns that cast to all nulls
SELECT 'cast' AS "check", 'basket_lines.offer_id' AS subject, CAST(CASE WHEN count(offer_id) > 0 THEN count(CASE WHEN offer_id IS NOT NULL AND TRY_CAST(trim(offer_id) AS BIGINT) IS NULL THEN 1 END) / count(offer_id) ELSE 0 END AS DOUBLE) AS observed, CAST(1 AS DOUBLE) AS expected, CAST(CASE WHEN NOT (count(offer_id) > 0 AND count(CASE WHEN offer_id IS NOT NULL AND TRY_CAST(trim(offer_id) AS BIGINT) IS NULL THEN 1 END) = count(offer_id)) THEN 1 ELSE 0 END AS INTEGER) AS passed FROM basket_lines
UNION ALL SELECT 'cast' AS "check", 'basket_lines.voided_purch_dtl_id' AS subject, CAST(CASE WHEN count(voided_purch_dtl_id) > 0 THEN count(CASE WHEN voided_purch_dtl_id IS NOT NULL AND TRY_CAST(trim(voided_purch_dtl_id) AS BIGINT) IS NULL THEN 1 END) / count(voided_purch_dtl_id) ELSE 0 END AS DOUBLE) AS observed, CAST(1 AS DOUBLE) AS expected, CAST(CASE WHEN NOT (count(voided_purch_dtl_id) > 0 AND count(CASE WHEN voided_purch_dtl_id IS NOT NULL AND TRY_CAST(trim(voided_purch_dtl_id) AS BIGINT) IS NULL THEN 1 END) = count(voided_purch_dtl_id)) THEN 1 ELSE 0 END AS INTEGER) AS passed FROM basket_lines
UNION ALL SELECT 'cast' AS "check", 'basket_lines.article_nbr' AS subject, CAST(CASE WHEN count(article_nbr) > 0 THEN count(CASE WHEN article_nbr IS NOT NULL AND TRY_CAST(trim(article_nbr) AS BIGINT) IS NULL THEN 1 END) / count(article_nbr) ELSE 0 END AS DOUBLE) AS observed, CAST(1 AS DOUBLE) AS expected, CAST(CASE WHEN NOT (count(article_nbr) > 0 AND count(CASE WHEN article_nbr IS NOT NULL AND TRY_CAST(trim(article_nbr) AS BIGINT) IS NULL THEN 1 END) = count(article_nbr)) THEN 1 ELSE 0 END AS INTEGER) AS passed FROM basket_lines
UNION ALL SELECT 'cast' AS "check", 'members.mbrshp_nbr' AS subject, CAST(CASE WHEN count(mbrshp_nbr) > 0 THEN count(CASE WHEN mbrshp_nbr IS NOT NULL AND TRY_CAST(trim(mbrshp_nbr) AS BIGINT) IS NULL THEN 1 END) / count(mbrshp_nbr) ELSE 0 END AS DOUBLE) AS observed, CAST(1 AS DOUBLE) AS expected, CAST(CASE WHEN NOT (count(mbrshp_nbr) > 0 AND count(CASE WHEN mbrshp_nbr IS NOT NULL AND TRY_CAST(trim(mbrshp_nbr) AS BIGINT) IS NULL THEN 1 END) = count(mbrshp_nbr)) THEN 1 ELSE 0 END AS INTEGER) AS passed FROM members
UNION ALL SELECT 'cast' AS "check", 'email_events.mbrshp_nbr' AS subject, CAST(CASE WHEN count(mbrshp_nbr) > 0 THEN count(CASE WHEN mbrshp_nbr IS NOT NULL AND TRY_CAST(trim(mbrshp_nbr) AS BIGINT) IS NULL THEN 1 END) / count(mbrshp_nbr) ELSE 0 END AS DOUBLE) AS observed, CAST(1 AS DOUBLE) AS expected, CAST(CASE WHEN NOT (count(mbrshp_nbr) > 0 AND count(CASE WHEN mbrshp_nbr IS NOT NULL AND TRY_CAST(trim(mbrshp_nbr) AS BIGINT) IS NULL THEN 1 END) = count(mbrshp_nbr)) THEN 1 ELSE 0 END AS INTEGER) AS passed FROM email_events
