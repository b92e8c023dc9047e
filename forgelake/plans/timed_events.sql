-- The silver rows that say when they happened.
SELECT * FROM {{silver_build}} WHERE created_at IS NOT NULL
