SELECT collection, make_timestamp(epoch_us(datetime))::DATE AS sensing_date, count(*) AS items,
       min(datetime) AS first_datetime, max(datetime) AS last_datetime,
       coalesce(sum(assets.product.file_size), 0)::BIGINT AS total_bytes
FROM published_items WHERE collection IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL
