SELECT * FROM fetched_records
