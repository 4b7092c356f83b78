-- uses: latest_versions
SELECT * REPLACE (lower(from_address) AS from_address, lower(to_address) AS to_address)
FROM latest_versions
