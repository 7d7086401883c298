-- The times at which the source is looked at. Infinity stands for everything that has been seen.
SELECT unnest(
    ['2024-01-01', '2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01', 'infinity']::TIMESTAMP[]
) AS load_time
