WITH r AS (SELECT DISTINCT * FROM reviews)
SELECT CAST(count(*) AS BIGINT) AS reviews,
       CASE WHEN count(*) = 0 THEN NULL ELSE
         CAST(CAST(sign(sum(rating)) * ((abs(CAST(sum(rating) AS HUGEINT)) * 200 + count(*)) // (2 * count(*)))
              AS DECIMAL(30,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_rating
FROM r
