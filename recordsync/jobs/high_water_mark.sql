-- Newest creation time of persons minus one day, else the default start (UTC wall time).
SELECT timezone('UTC', coalesce(max(createdDate) - INTERVAL 24 HOUR, TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS since FROM persons
