-- per cell summaries of age and prior spend
WITH b AS (SELECT DISTINCT * FROM baskets), base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008),
mi AS (SELECT member, min(inhome_date) AS d FROM base GROUP BY member),
prior AS (SELECT mi.member, coalesce(sum(b.tot_sales_amt), 0) AS spend, count(b.purch_hdr_id) AS trips
          FROM mi LEFT JOIN b ON b.mbrshp_sid = mi.member AND b.purch_dt >= mi.d - 364 AND b.purch_dt < mi.d GROUP BY mi.member),
m AS (SELECT DISTINCT b2.cell_id, b2.member, mm.member_age AS age, coalesce(p.spend, 0) AS spend FROM base b2
      LEFT JOIN (SELECT DISTINCT mbrshp_sid, member_age FROM members) mm ON mm.mbrshp_sid = b2.member LEFT JOIN prior p ON p.member = b2.member)
SELECT cell_id, 'age' AS measure, count(DISTINCT member) AS members, count(*) - count(age) AS nulls, avg(age) AS mean,
  quantile_cont(age, 0.01) AS p01, quantile_cont(age, 0.99) AS p99 FROM m GROUP BY cell_id
UNION ALL
SELECT cell_id, 'spend', count(DISTINCT member), count(*) - count(spend), avg(spend), quantile_cont(spend, 0.01), quantile_cont(spend, 0.99) FROM m GROUP BY cell_id
