-- Greatest valid vehicle update instant.
SELECT max(CASE WHEN updatedAt BETWEEN 0 AND 9223372036 THEN to_timestamp(updatedAt) AT TIME ZONE 'UTC' END) AS last_sync_ts FROM entities
