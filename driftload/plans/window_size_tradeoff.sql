WITH {parsed_changes},
windows AS (
    SELECT window_seconds, count(*) AS sent, count(DISTINCT id_key) AS kept
    FROM (SELECT published, id_key, unnest([17, 60, 300, 3600, 86400]) AS window_seconds FROM records)
    GROUP BY window_seconds, published // 1000000 // window_seconds
)
SELECT window_seconds, count(*) AS window_count, sum(sent)::BIGINT AS record_count, sum(kept)::BIGINT AS kept_count,
    max(sent) AS largest_batch, max(kept) AS largest_load, sum(kept) / sum(sent) AS kept_share
FROM windows
GROUP BY window_seconds
