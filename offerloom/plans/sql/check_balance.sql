-- treated cells' prior spend against control
WITH b AS (SELECT DISTINCT * FROM baskets), base AS (SELECT DISTINCT * FROM past_assignments WHERE experiment_id = 9008),
mi AS (SELECT member, min(inhome_date) AS d FROM base GROUP BY member),
prior AS (SELECT mi.member, coalesce(sum(b.tot_sales_amt), 0) AS spend, count(b.purch_hdr_id) AS trips
          FROM mi LEFT JOIN b ON b.mbrshp_sid = mi.member AND b.purch_dt >= mi.d - 364 AND b.purch_dt < mi.d GROUP BY mi.member),
m AS (SELECT DISTINCT cell_id, member FROM base),
s AS (SELECT m.cell_id, avg(coalesce(p.spend, 0)) AS mean_spend FROM m LEFT JOIN prior p USING (member) GROUP BY m.cell_id),
ctrl AS (SELECT min(cell_id) AS c FROM (SELECT cell_id FROM base GROUP BY cell_id HAVING count(cpn_nbr) = 0)),
cm AS (SELECT s.mean_spend AS control_mean FROM s, ctrl WHERE s.cell_id = ctrl.c)
SELECT s.cell_id, s.mean_spend, cm.control_mean, s.mean_spend / cm.control_mean AS ratio,
  CASE WHEN abs(s.mean_spend / cm.control_mean - 1) <= 0.05 THEN 1 ELSE 0 END AS passed
FROM s, cm, ctrl WHERE s.cell_id <> ctrl.c
