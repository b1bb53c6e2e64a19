SELECT text_norm, count(DISTINCT channel_name) AS n_channels, count(*) AS n_messages,
       arg_min(channel_name, (message_date, message_id)) AS first_channel
FROM (SELECT channel_name, message_id, message_date,
             trim(replace(regexp_replace(lower(message_text),
                  '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
                  chr(8203), ''), ' ') AS text_norm
      FROM fact)
WHERE text_norm <> ''
GROUP BY text_norm HAVING count(DISTINCT channel_name) >= 2
