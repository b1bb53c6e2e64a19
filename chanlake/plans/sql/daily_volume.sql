SELECT full_date, n_messages, n_messages - lag(n_messages) OVER (ORDER BY full_date) AS change
FROM (SELECT d.full_date, CAST(coalesce(c.n, 0) AS BIGINT) AS n_messages
      FROM dim_dates d LEFT JOIN (SELECT date_key, count(*) AS n FROM fact GROUP BY date_key) c USING (date_key))
