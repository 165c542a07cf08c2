SELECT dataset, file_month, collection, dataset || '.parquet/' || file_month || '.parquet' AS object_key,
       count(*) AS items,
       strftime(make_timestamp(epoch_us(min(datetime))), '%Y-%m-%dT%H:%M:%S.%fZ') AS first_datetime,
       strftime(make_timestamp(epoch_us(max(datetime))), '%Y-%m-%dT%H:%M:%S.%fZ') AS last_datetime
FROM published_items WHERE collection IS NOT NULL GROUP BY dataset, file_month, collection
