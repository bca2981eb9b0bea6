-- purchases from keyword categories in the trailing year
WITH b AS (SELECT DISTINCT * FROM baskets), l0 AS (SELECT DISTINCT * FROM basket_lines), lb AS (SELECT l0.* EXCLUDE (purch_dt), b.mbrshp_sid, b.site_nbr, b.purch_dt, (CAST(date_trunc('week', b.purch_dt + 1) AS DATE) + 5) AS week_end FROM l0 JOIN b USING (purch_hdr_id)), cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_nbr ORDER BY eff_dt DESC, exp_dt DESC, gtin_cd) AS rn FROM item_master WHERE article_nbr IS NOT NULL) WHERE rn = 1), weeks AS (SELECT CAST(unnest(generate_series(DATE '2017-07-08', DATE '2019-06-29', INTERVAL 7 DAY)) AS DATE) AS week_end),
pop AS (SELECT mbrshp_sid FROM baskets WHERE purch_dt BETWEEN DATE '2017-07-02' AND DATE '2019-06-29' AND mbrshp_sid IS NOT NULL
        UNION SELECT mbrshp_sid FROM members WHERE mbrshp_exp_dt >= DATE '2019-06-29' - 90),
spine AS (SELECT mbrshp_sid, week_end FROM pop CROSS JOIN weeks),
tok AS (SELECT article_nbr, ' ' || regexp_replace(upper(coalesce(ah4_desc, '')), '[^[:alpha:]'']+', ' ', 'g') || ' ' AS d4,
               ' ' || regexp_replace(upper(coalesce(ah5_desc, '')), '[^[:alpha:]'']+', ' ', 'g') || ' ' AS d5,
               ' ' || regexp_replace(upper(coalesce(ah6_desc, '')), '[^[:alpha:]'']+', ' ', 'g') || ' ' AS d6 FROM cur),
f AS (SELECT article_nbr, CASE WHEN (contains(d4, ' MEN ') OR contains(d4, ' MENS ') OR contains(d4, ' MEN''S ') OR contains(d5, ' MEN ') OR contains(d5, ' MENS ') OR contains(d5, ' MEN''S ') OR contains(d6, ' MEN ') OR contains(d6, ' MENS ') OR contains(d6, ' MEN''S ')) AND NOT (contains(d4, ' WOMEN ') OR contains(d4, ' WOMENS ') OR contains(d4, ' WOMEN''S ') OR contains(d5, ' WOMEN ') OR contains(d5, ' WOMENS ') OR contains(d5, ' WOMEN''S ') OR contains(d6, ' WOMEN ') OR contains(d6, ' WOMENS ') OR contains(d6, ' WOMEN''S ')) THEN 1 ELSE 0 END AS bought_men, CASE WHEN (contains(d4, ' WOMEN ') OR contains(d4, ' WOMENS ') OR contains(d4, ' WOMEN''S ') OR contains(d5, ' WOMEN ') OR contains(d5, ' WOMENS ') OR contains(d5, ' WOMEN''S ') OR contains(d6, ' WOMEN ') OR contains(d6, ' WOMENS ') OR contains(d6, ' WOMEN''S ')) AND NOT (contains(d4, ' MEN ') OR contains(d4, ' MENS ') OR contains(d4, ' MEN''S ') OR contains(d5, ' MEN ') OR contains(d5, ' MENS ') OR contains(d5, ' MEN''S ') OR contains(d6, ' MEN ') OR contains(d6, ' MENS ') OR contains(d6, ' MEN''S ')) THEN 1 ELSE 0 END AS bought_women, CASE WHEN (contains(d4, ' PET ') OR contains(d4, ' PETS ') OR contains(d4, ' PET''S ') OR contains(d5, ' PET ') OR contains(d5, ' PETS ') OR contains(d5, ' PET''S ') OR contains(d6, ' PET ') OR contains(d6, ' PETS ') OR contains(d6, ' PET''S ')) AND NOT (contains(d4, ' FUNERAL ') OR contains(d4, ' URN ') OR contains(d5, ' FUNERAL ') OR contains(d5, ' URN ') OR contains(d6, ' FUNERAL ') OR contains(d6, ' URN ')) THEN 1 ELSE 0 END AS bought_pet, CASE WHEN (contains(d4, ' CHILDREN ') OR contains(d4, ' CHILDREN''S ') OR contains(d4, ' KID ') OR contains(d4, ' KIDS ') OR contains(d4, ' KID''S ') OR contains(d4, ' GIRL ') OR contains(d4, ' GIRLS ') OR contains(d4, ' GIRL''S ') OR contains(d4, ' BOY ') OR contains(d4, ' BOYS ') OR contains(d4, ' BOY''S ') OR contains(d5, ' CHILDREN ') OR contains(d5, ' CHILDREN''S ') OR contains(d5, ' KID ') OR contains(d5, ' KIDS ') OR contains(d5, ' KID''S ') OR contains(d5, ' GIRL ') OR contains(d5, ' GIRLS ') OR contains(d5, ' GIRL''S ') OR contains(d5, ' BOY ') OR contains(d5, ' BOYS ') OR contains(d5, ' BOY''S ') OR contains(d6, ' CHILDREN ') OR contains(d6, ' CHILDREN''S ') OR contains(d6, ' KID ') OR contains(d6, ' KIDS ') OR contains(d6, ' KID''S ') OR contains(d6, ' GIRL ') OR contains(d6, ' GIRLS ') OR contains(d6, ' GIRL''S ') OR contains(d6, ' BOY ') OR contains(d6, ' BOYS ') OR contains(d6, ' BOY''S ')) AND NOT (contains(d4, ' NEWBORN ') OR contains(d4, ' INFANT ') OR contains(d4, ' CEREAL ') OR contains(d5, ' NEWBORN ') OR contains(d5, ' INFANT ') OR contains(d5, ' CEREAL ') OR contains(d6, ' NEWBORN ') OR contains(d6, ' INFANT ') OR contains(d6, ' CEREAL ')) THEN 1 ELSE 0 END AS bought_children, CASE WHEN (contains(d4, ' BABY ') OR contains(d4, ' BABY''S ') OR contains(d4, ' BABIES ') OR contains(d4, ' INFANT ') OR contains(d4, ' DIAPERS ') OR contains(d4, ' NEWBORN ') OR contains(d5, ' BABY ') OR contains(d5, ' BABY''S ') OR contains(d5, ' BABIES ') OR contains(d5, ' INFANT ') OR contains(d5, ' DIAPERS ') OR contains(d5, ' NEWBORN ') OR contains(d6, ' BABY ') OR contains(d6, ' BABY''S ') OR contains(d6, ' BABIES ') OR contains(d6, ' INFANT ') OR contains(d6, ' DIAPERS ') OR contains(d6, ' NEWBORN ')) AND NOT (contains(d4, ' RIBS ') OR contains(d4, ' COTTON SWABS ') OR contains(d4, ' WIPES ') OR contains(d5, ' RIBS ') OR contains(d5, ' COTTON SWABS ') OR contains(d5, ' WIPES ') OR contains(d6, ' RIBS ') OR contains(d6, ' COTTON SWABS ') OR contains(d6, ' WIPES ')) THEN 1 ELSE 0 END AS bought_baby FROM tok),
x AS (SELECT lb.mbrshp_sid, lb.purch_dt, f.* EXCLUDE (article_nbr) FROM lb JOIN f USING (article_nbr)
      WHERE lb.sales_ctgry_cd = '03' AND lb.sales_qty > 0 AND lb.qty_in_units > 0 AND lb.mbrshp_sid IS NOT NULL)
SELECT s.mbrshp_sid, s.week_end, CAST(coalesce(max(x.bought_men), 0) AS INTEGER) AS bought_men, CAST(coalesce(max(x.bought_women), 0) AS INTEGER) AS bought_women, CAST(coalesce(max(x.bought_pet), 0) AS INTEGER) AS bought_pet, CAST(coalesce(max(x.bought_children), 0) AS INTEGER) AS bought_children, CAST(coalesce(max(x.bought_baby), 0) AS INTEGER) AS bought_baby
FROM spine s LEFT JOIN x ON x.mbrshp_sid = s.mbrshp_sid AND x.purch_dt > s.week_end - 364 AND x.purch_dt <= s.week_end WHERE s.week_end >= DATE '2018-07-07' GROUP BY ALL
