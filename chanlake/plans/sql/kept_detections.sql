, kept AS (
    SELECT DISTINCT d.image_path, d.channel_name, d.message_id, d.object_class, d.confidence, d.box, d.model_version,
           d.detected_at, md5(d.channel_name) AS channel_id
    FROM object_detections d
    JOIN (SELECT image_path, max(model_version) AS v FROM object_detections WHERE confidence >= 0.5 GROUP BY 1) m
      ON m.image_path = d.image_path AND m.v = d.model_version
    WHERE d.confidence >= 0.5
),
kept_on_fact AS (
    SELECT k.*, f.channel_name AS fact_channel, f.message_date FROM kept k
    JOIN fact f ON f.channel_id = k.channel_id AND f.message_id = k.message_id
)
