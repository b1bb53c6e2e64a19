SELECT channel_name, CAST(sum(views) AS BIGINT) AS total_views, avg(views) AS avg_views,
       CAST(sum(forwards) AS BIGINT) AS total_forwards,
       arg_max(message_id, (views, -message_id)) FILTER (WHERE views IS NOT NULL) AS top_message_id
FROM (SELECT channel_name, message_id,
             CASE WHEN json_type(raw_message_json, '$.views') IN ('UBIGINT', 'BIGINT')
                  THEN CAST(raw_message_json ->> '$.views' AS BIGINT) END AS views,
             CASE WHEN json_type(raw_message_json, '$.forwards') IN ('UBIGINT', 'BIGINT')
                  THEN CAST(raw_message_json ->> '$.forwards' AS BIGINT) END AS forwards
      FROM fact)
GROUP BY channel_name
