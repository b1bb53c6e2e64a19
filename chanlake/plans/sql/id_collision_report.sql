SELECT p.id, CAST(len(p.channels) AS INTEGER) AS n_channels, p.channels, r.channel_name AS raw_channel,
       CAST(len(p.channels) - 1 AS INTEGER) AS n_lost
FROM (SELECT id, list_sort(list(DISTINCT ch)) AS channels
      FROM (SELECT id, channel_name AS ch FROM accepted UNION ALL SELECT id, channel_name FROM raw_messages)
      WHERE ch IS NOT NULL GROUP BY id HAVING count(DISTINCT ch) >= 2) p
LEFT JOIN raw r USING (id)
