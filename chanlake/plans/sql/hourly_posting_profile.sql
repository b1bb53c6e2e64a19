SELECT channel_name, CAST(dayofweek(message_date) AS INTEGER) AS day_of_week,
       CAST(hour(message_date) AS INTEGER) AS hour, count(*) AS n_messages
FROM fact GROUP BY ALL
