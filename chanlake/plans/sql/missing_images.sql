SELECT f.message_id, f.channel_name, f.image_path,
       CASE WHEN f.image_path IS NULL THEN 'no_path' WHEN i.path IS NULL THEN 'file_missing' ELSE 'empty_file' END AS reason
FROM fact f LEFT JOIN image_files i ON i.path = f.image_path
WHERE f.has_image AND (f.image_path IS NULL OR i.path IS NULL OR i.length = 0)
