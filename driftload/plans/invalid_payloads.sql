WITH {dead_letters}
SELECT feed, strftime(make_timestamp(published), '%Y-%m-%d') AS dt, reason, count(*) AS dead_letters
FROM dead_letters
GROUP BY ALL
