SELECT fetched_at::DATE AS fetch_date, count(*) AS n_updates,
       count(*) FILTER (deleted) AS n_deleted, count(*) FILTER (lag_days > 7) AS n_backdated,
       max(lag_days)::INT AS max_lag_days
FROM (SELECT *, if(deleted, NULL, fetched_at::DATE - date) AS lag_days FROM all_versions)
WHERE entity = 'salesorder' AND update_id IS NOT NULL GROUP BY ALL
