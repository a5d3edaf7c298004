SELECT key_prefix, store_table, row_key, count(DISTINCT cell_name) AS cells, count(*) AS versions,
       max(written_at) AS last_written_at
FROM (
    SELECT *, unnest(['202212', '20221231_18', '20221231_18_', '20221231_N', '20221231_n', '2021']) AS key_prefix
    FROM stored_cells
)
WHERE starts_with(row_key, key_prefix) GROUP BY ALL
