-- uses: judged_pages
WITH RECURSIVE walk(scan_id, ending, end_page, item_count) AS (
    SELECT DISTINCT scan_id, NULL::VARCHAR, -1, 0::BIGINT FROM judged_pages
    UNION ALL
    SELECT walk.scan_id, CASE WHEN page.scan_id IS NULL THEN 'aborted' ELSE page.ending END,
           end_page + 1, item_count + coalesce(len(items), 0)
    FROM walk
    LEFT JOIN judged_pages page ON page.scan_id = walk.scan_id AND page_number = end_page + 1
    WHERE walk.ending IS NULL
)
SELECT * FROM walk WHERE ending IS NOT NULL
