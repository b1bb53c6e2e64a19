SELECT path AS image_path, length AS n_bytes FROM image_files
WHERE path NOT IN (SELECT j ->> '$.image_path' FROM parsed WHERE j IS NOT NULL AND j ->> '$.image_path' IS NOT NULL)
