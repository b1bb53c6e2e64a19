SELECT c.channel_name, g.gap_seconds, g.gap_start, g.gap_end
FROM (SELECT DISTINCT channel_name FROM fact) c
LEFT JOIN (
    SELECT channel_name, arg_max(gap_seconds, (us, -epoch_us(prev))) AS gap_seconds,
           arg_max(prev, (us, -epoch_us(prev))) AS gap_start, arg_max(message_date, (us, -epoch_us(prev))) AS gap_end
    FROM (SELECT channel_name, prev, message_date, epoch_us(message_date) - epoch_us(prev) AS us,
                 CAST(floor((epoch_us(message_date) - epoch_us(prev)) / 1000000) AS BIGINT) AS gap_seconds
          FROM (SELECT channel_name, message_date,
                       lag(message_date) OVER (PARTITION BY channel_name ORDER BY message_date, message_id) AS prev
                FROM fact)
          WHERE prev IS NOT NULL)
    GROUP BY channel_name) g USING (channel_name)
