SELECT requested_at::DATE AS request_date, count(*) AS requests,
    count(*) FILTER (outcome = 'hit') AS hits,
    count(*) FILTER (outcome = 'expired') AS expired,
    count(*) FILTER (outcome = 'unreadable') AS unreadable,
    count(*) FILTER (outcome = 'never_written') AS never_written,
    hits / requests AS hit_rate,
    avg(age_seconds) FILTER (outcome = 'hit') AS mean_hit_age_seconds
FROM {{cache_at_requests}} GROUP BY request_date
