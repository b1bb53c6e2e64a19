SELECT channel_name, count(*) AS n_messages,
       count(*) FILTER (WHERE message_text IS NOT NULL AND message_text <> '') AS n_text,
       count(*) FILTER (WHERE has_image) AS n_images, count(image_path) AS n_image_files,
       min(message_date) AS first_date, max(message_date) AS last_date,
       count(DISTINCT CAST(message_date AS DATE)) AS active_days, avg(message_length) AS avg_length
FROM fact GROUP BY channel_name
