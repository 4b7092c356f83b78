-- uses: walk_indexer_pages, normalize_indexer_events
SELECT events.*, fetched_at, NULL AS block_hash
FROM normalize_indexer_events events
JOIN indexer_pages USING (scan_id, page_number)
JOIN walk_indexer_pages USING (scan_id)
WHERE ending <> 'aborted' AND page_number BETWEEN 0 AND end_page AND block_timestamp IS NOT NULL
