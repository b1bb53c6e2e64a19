SELECT channel_name,
       CASE WHEN json_type(m, '$.media') IS NULL OR json_type(m, '$.media') = 'NULL' THEN 'none'
            ELSE m ->> '$.media._' END AS media_type,
       count(*) AS n_messages, count(*) FILTER (WHERE json_type(m, '$.message') = 'VARCHAR') AS n_with_text
FROM (SELECT channel_name, message::JSON AS m FROM raw) GROUP BY ALL
