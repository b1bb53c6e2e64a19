SELECT channel_name, CAST(message_date AS DATE) AS full_date, count(*) AS n_messages,
       count(*) FILTER (WHERE has_image) AS n_images,
       count(*) FILTER (WHERE message_text IS NOT NULL AND message_text <> '') AS n_text
FROM fact GROUP BY ALL
