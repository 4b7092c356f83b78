-- uses: numbered_headers
SELECT height,
       first(header_seconds ORDER BY header_fetched_at DESC, header_seconds DESC) AS header_seconds
FROM numbered_headers
WHERE height IS NOT NULL AND header_seconds IS NOT NULL
GROUP BY 1
