SELECT fact_channel AS channel_name, object_class, count(DISTINCT image_path) AS n_images, count(*) AS n_objects
FROM kept_on_fact GROUP BY ALL
