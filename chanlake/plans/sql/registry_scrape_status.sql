SELECT r.channel_name, r.channel_link, CAST(coalesce(l.n, 0) AS BIGINT) AS n_lake_lines, l.last_scrape,
       CAST(coalesce(a.n, 0) AS BIGINT) AS n_archive_rows, coalesce(l.n, 0) = 0 AND coalesce(a.n, 0) = 0 AS never_scraped
FROM channel_registry r
LEFT JOIN (SELECT channel_name, count(*) AS n, max(scrape_date) AS last_scrape FROM lake_messages GROUP BY 1) l
    USING (channel_name)
LEFT JOIN (SELECT channel_link, count(*) AS n FROM channel_archive GROUP BY 1) a USING (channel_link)
