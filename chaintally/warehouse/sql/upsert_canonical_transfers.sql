-- uses: latest_versions
SELECT *, amount_raw * 0.000001 AS amount_tokens FROM latest_versions
