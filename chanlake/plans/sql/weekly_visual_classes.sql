SELECT CAST(date_trunc('week', message_date) AS DATE) AS week_start, object_class,
       count(DISTINCT message_id) AS n_messages, count(DISTINCT image_path) AS n_images
FROM kept_on_fact GROUP BY ALL
