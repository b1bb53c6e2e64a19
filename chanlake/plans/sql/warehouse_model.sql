-- The warehouse chain in DuckDB SQL, as an independent statement of what the
-- Spark jobs compute: accepted lake lines, the raw table after the load
-- (keyed by id), staging and the fact.  Query files append a SELECT to it.
WITH parsed AS (
    SELECT scrape_date, channel_name, landed_at, pos, payload,
           CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT' THEN payload::JSON END AS j
    FROM lake_messages
),
lines AS (
    SELECT *,
           CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(j ->> '$.id' AS BIGINT)
                WHEN json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(j ->> '$.id', '[0-9]+')
                    THEN TRY_CAST(j ->> '$.id' AS BIGINT) END AS id,
           j ->> '$.channel_name' AS payload_channel
    FROM parsed
),
bad_batches AS (
    SELECT DISTINCT scrape_date, channel_name, landed_at FROM lines WHERE id IS NULL
),
accepted AS (
    SELECT l.* FROM lines l
    ANTI JOIN bad_batches b USING (scrape_date, channel_name, landed_at)
),
raw_union AS (
    SELECT id, channel_name AS ch, message AS msg, scraped_at AS ts, 0 AS src,
           NULL::DATE AS k1, NULL::VARCHAR AS k2, NULL::TIMESTAMP AS k3, NULL::INTEGER AS k4, NULL::VARCHAR AS k5
    FROM raw_messages
    UNION ALL
    SELECT id, payload_channel, payload, NULL::TIMESTAMP, 1, scrape_date, channel_name, landed_at, pos, payload
    FROM accepted
),
raw_ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY id ORDER BY src, k1, k2, k3, k4, k5) AS first_rn,
           row_number() OVER (PARTITION BY id ORDER BY src DESC, k1 DESC, k2 DESC, k3 DESC, k4 DESC, k5 DESC) AS last_rn
    FROM raw_union
),
raw AS (
    SELECT f.id, f.ch AS channel_name, l.msg AS message, l.src AS loaded, l.ts AS old_scraped_at
    FROM raw_ranked f JOIN raw_ranked l ON f.id = l.id AND l.last_rn = 1
    WHERE f.first_rn = 1
),
typed AS (
    SELECT CASE WHEN json_type(m, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(m ->> '$.id' AS BIGINT)
                WHEN json_type(m, '$.id') = 'VARCHAR' AND regexp_full_match(m ->> '$.id', '[0-9]+')
                    THEN TRY_CAST(m ->> '$.id' AS BIGINT) END AS message_id,
           channel_name,
           CAST(regexp_replace(m ->> '$.date', '(Z|[+-][0-9]{2}:[0-9]{2})$', '') AS TIMESTAMP) AS message_date,
           m ->> '$.message' AS message_text,
           m ->> '$.image_path' AS image_path,
           coalesce(contains(m ->> '$.media._', 'Photo'), false) AS has_image,
           m AS raw_message_json
    FROM (SELECT *, message::JSON AS m FROM raw) r
),
staging AS (
    SELECT * FROM typed WHERE message_text IS NOT NULL OR has_image
),
dim_channels AS (
    SELECT DISTINCT md5(channel_name) AS channel_id, channel_name FROM staging
),
dim_dates AS (
    SELECT CAST(d AS DATE) AS full_date, CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key
    FROM (SELECT min(message_date) AS lo, max(message_date) AS hi FROM staging) b,
         generate_series(CAST(b.lo AS DATE), CAST(b.hi AS DATE), INTERVAL 1 DAY) AS t(d)
    WHERE b.lo IS NOT NULL
),
fact AS (
    SELECT message_id, md5(channel_name) AS channel_id,
           CAST(strftime(message_date, '%Y%m%d') AS INTEGER) AS date_key,
           message_text, has_image, image_path, CAST(length(message_text) AS INTEGER) AS message_length,
           message_date, raw_message_json, channel_name
    FROM staging
    WHERE channel_name IS NOT NULL AND message_date IS NOT NULL
)
