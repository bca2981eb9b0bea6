-- email events per member, mail and first send date with the first-open week
WITH m AS (SELECT DISTINCT mbrshp_nbr, mbrshp_sid FROM members),
e AS (SELECT *, CASE WHEN regexp_full_match(trim(mbrshp_nbr), '[0-9]{1,11}') THEN lpad(trim(mbrshp_nbr), 11, '0') END AS card FROM (SELECT DISTINCT * FROM email_events))
SELECT m.mbrshp_sid, e.mail_id, e.first_send_dt, sum(e.total_send) AS total_send, sum(e.total_open) AS total_open, sum(e.total_click) AS total_click,
       min(e.first_open_dt) AS first_open_dt, min(e.first_open_dt) + CAST(6 - CAST(dayofweek(min(e.first_open_dt)) AS INTEGER) AS INTEGER) AS open_week_end
FROM e JOIN m ON e.card = m.mbrshp_nbr GROUP BY ALL
