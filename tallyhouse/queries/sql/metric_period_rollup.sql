WITH periods AS (
    SELECT metric, dimension, member, grain, span, date_trunc(grain, date)::DATE AS period_start,
           sum(value)::TEXT::DOUBLE AS value, count(*) AS n_days
    FROM feed_rows,
         (VALUES ('week', INTERVAL 7 DAY), ('month', INTERVAL 1 MONTH),
                 ('quarter', INTERVAL 3 MONTH), ('year', INTERVAL 1 YEAR)) AS grains(grain, span)
    WHERE value IS NOT NULL GROUP BY ALL
)
SELECT p.* EXCLUDE (span), earlier.value AS previous_value
FROM periods p
LEFT JOIN periods earlier
  ON earlier.metric = p.metric AND earlier.dimension IS NOT DISTINCT FROM p.dimension
 AND earlier.member IS NOT DISTINCT FROM p.member AND earlier.grain = p.grain
 AND earlier.period_start = (p.period_start - p.span)::DATE
