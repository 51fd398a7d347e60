WITH {change_fields}
SELECT strftime(make_timestamp(hour), '%Y-%m-%d') AS dt, key AS column_name, count(*) AS groups_with_value,
    count(*) FILTER (NOT is_kept) AS groups_losing, groups_losing / groups_with_value AS loss_share
FROM (SELECT hour, id_key, key, bool_or(wins) AS is_kept FROM fields WHERE is_filled GROUP BY ALL)
GROUP BY dt, key
