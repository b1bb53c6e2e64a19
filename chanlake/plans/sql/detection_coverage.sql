SELECT channel_name, n_photo_messages, n_with_file, n_detected,
       CASE WHEN n_with_file > 0 THEN n_detected / n_with_file END AS detected_share
FROM (SELECT f.channel_name,
             count(*) FILTER (WHERE f.has_image) AS n_photo_messages,
             count(*) FILTER (WHERE f.has_image AND i.path IS NOT NULL) AS n_with_file,
             count(*) FILTER (WHERE d.message_id IS NOT NULL) AS n_detected
      FROM fact f
      LEFT JOIN (SELECT DISTINCT path FROM image_files WHERE length > 0) i ON i.path = f.image_path
      LEFT JOIN (SELECT DISTINCT channel_id, message_id FROM kept_on_fact) d
        ON d.channel_id = f.channel_id AND d.message_id = f.message_id
      GROUP BY f.channel_name)
