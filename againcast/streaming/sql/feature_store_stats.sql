WITH messages AS {{valid_messages}}
SELECT count(DISTINCT user_id) AS active_users, count(*) AS buffered_events,
    (SELECT count(DISTINCT user_id) FROM messages WHERE event_type = 'purchase') AS users_with_purchases,
    (SELECT count(DISTINCT user_id) FROM messages WHERE event_type = 'view') AS users_with_views,
    count(DISTINCT (user_id, product_id)) FILTER (last_updated > now - INTERVAL 3600 SECOND)
        AS cached_entries
FROM {{buffered_messages}}
