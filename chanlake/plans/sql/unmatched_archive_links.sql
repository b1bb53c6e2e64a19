SELECT a.channel_link, a.n_messages,
       (SELECT min(r.channel_name) FROM channel_registry r
        WHERE regexp_replace(lower(r.channel_link), '/$', '') = regexp_replace(lower(a.channel_link), '/$', '')) AS close_match
FROM (SELECT channel_link, count(*) AS n_messages FROM channel_archive GROUP BY 1) a
WHERE a.channel_link NOT IN (SELECT channel_link FROM channel_registry)
