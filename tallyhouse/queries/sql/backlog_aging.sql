SELECT department,
       CASE WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            ELSE '91+' END AS bucket,
       count(*) AS n_orders, coalesce(sum(unshipped), 0)::TEXT::DOUBLE AS amount
FROM (SELECT *, max(date) OVER () - date AS age FROM pulled_docs WHERE entity = 'salesorder')
WHERE is_open AND date IS NOT NULL
GROUP BY ALL
