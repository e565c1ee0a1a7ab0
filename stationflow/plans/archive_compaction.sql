-- Newest version of every archive row.
-- key: device_id, timestamp
SELECT * EXCLUDE (write_id) REPLACE (timestamp::TIMESTAMP AS timestamp) FROM archive_versions
QUALIFY row_number() OVER (PARTITION BY device_id, timestamp ORDER BY write_id DESC) = 1
