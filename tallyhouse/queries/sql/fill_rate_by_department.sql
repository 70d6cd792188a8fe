SELECT month, department, count(*) AS n_lines,
       count(*) FILTER (shipped >= quantity) AS n_complete,
       count(*) FILTER (shipped > quantity) AS n_over,
       sum(quantity)::TEXT::DOUBLE AS ordered,
       sum(greatest(0, least(shipped, quantity)))::TEXT::DOUBLE / ordered AS fill_rate
FROM sale_lines WHERE quantity > 0 AND shipped IS NOT NULL GROUP BY month, department
