-- clips per member, offer and day
WITH m AS (SELECT DISTINCT mbrshp_nbr, mbrshp_sid FROM members),
c AS (SELECT * FROM (SELECT DISTINCT * FROM coupon_clips) WHERE lower(trim(eventtype)) = 'clip' AND regexp_full_match(trim(loyalty_nbr), '[0-9]{11}'))
SELECT m.mbrshp_sid, c.offercode, CAST(c.event_ts AS DATE) AS clip_date, CAST(c.event_ts AS DATE) + CAST(6 - CAST(dayofweek(CAST(c.event_ts AS DATE)) AS INTEGER) AS INTEGER) AS week_end, count(*) AS clips
FROM c JOIN m ON trim(c.loyalty_nbr) = m.mbrshp_nbr GROUP BY ALL
