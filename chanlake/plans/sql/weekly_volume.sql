SELECT week_start, n_messages, n_messages - lag(n_messages) OVER (ORDER BY week_start) AS change
FROM (SELECT w.week_start, CAST(coalesce(c.n, 0) AS BIGINT) AS n_messages
      FROM (SELECT DISTINCT CAST(date_trunc('week', full_date) AS DATE) AS week_start FROM dim_dates) w
      LEFT JOIN (SELECT CAST(date_trunc('week', message_date) AS DATE) AS week_start, count(*) AS n
                 FROM fact GROUP BY 1) c USING (week_start))
