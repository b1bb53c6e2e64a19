SELECT channel_name, n_messages, n_images, n_images / n_messages AS image_share,
       CAST(rank() OVER (ORDER BY n_images DESC) AS INTEGER) AS rank
FROM (SELECT channel_name, count(*) AS n_messages, count(*) FILTER (WHERE has_image) AS n_images
      FROM fact GROUP BY channel_name)
