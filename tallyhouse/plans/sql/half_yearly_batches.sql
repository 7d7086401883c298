-- Three loads half a year apart.
SELECT batch_id::BIGINT AS batch_id, load_time::TIMESTAMP AS load_time
FROM (VALUES (1, '2024-01-01'), (2, '2024-07-01'), (3, '2025-01-01')) AS batches(batch_id, load_time)
