, versions AS (SELECT min(model_version) AS old_v, max(model_version) AS new_v FROM object_detections),
both_photos AS (
    SELECT image_path FROM object_detections, versions WHERE model_version IN (old_v, new_v)
    GROUP BY image_path HAVING count(DISTINCT model_version) = 2
),
k AS (
    SELECT DISTINCT d.* FROM object_detections d, versions
    WHERE d.confidence >= 0.5 AND d.model_version IN (old_v, new_v) AND d.image_path IN (SELECT image_path FROM both_photos)
),
per_photo AS (
    SELECT image_path, object_class, bool_or(model_version = old_v) AS o, bool_or(model_version = new_v) AS n
    FROM k, versions GROUP BY ALL
)
SELECT p.object_class, p.n_both, p.n_old_only, p.n_new_only, c.mean_conf_old, c.mean_conf_new
FROM (SELECT object_class, count(*) FILTER (WHERE o AND n) AS n_both, count(*) FILTER (WHERE o AND NOT n) AS n_old_only,
             count(*) FILTER (WHERE n AND NOT o) AS n_new_only FROM per_photo GROUP BY 1) p
JOIN (SELECT object_class, avg(confidence) FILTER (WHERE model_version = old_v) AS mean_conf_old,
             avg(confidence) FILTER (WHERE model_version = new_v) AS mean_conf_new
      FROM k, versions GROUP BY 1) c USING (object_class)
