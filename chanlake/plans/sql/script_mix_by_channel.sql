SELECT channel_name, count(*) AS n_text, count(*) FILTER (WHERE eth) AS n_ethiopic, count(*) FILTER (WHERE lat) AS n_latin,
       count(*) FILTER (WHERE eth AND lat) AS n_both, count(*) FILTER (WHERE NOT eth AND NOT lat) AS n_neither
FROM (SELECT channel_name, regexp_matches(message_text, '[\x{1200}-\x{139F}\x{2D80}-\x{2DDF}]') AS eth,
             regexp_matches(message_text, '\p{Latin}') AS lat
      FROM fact WHERE message_text IS NOT NULL)
GROUP BY channel_name
