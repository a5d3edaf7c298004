SELECT (row_number() OVER (ORDER BY row_key))::INT AS place, * FROM fetched_records QUALIFY place <= 3
