SELECT scrape_date, channel_name, count(DISTINCT id) AS n_messages, max(id) AS first_id, min(id) AS last_id
FROM accepted GROUP BY scrape_date, channel_name
