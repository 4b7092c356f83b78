-- uses: iso_time_pattern
WITH fields AS (
    SELECT regexp_extract(line_text, '^(\S+) blocks=(\d{1,18})-(\d{1,18}) error=', ['t', 's', 'e']) AS f
    FROM failure_lines
),
failures AS (
    SELECT try_cast(f.t AS TIMESTAMPTZ) AS failed_at, try_cast(f.s AS BIGINT) AS s,
           try_cast(f.e AS BIGINT) AS e
    FROM fields
    WHERE regexp_full_match(f.t, (FROM iso_time_pattern)) AND failed_at IS NOT NULL AND s <= e
),
openings AS (
    SELECT DISTINCT s AS start_block
    FROM failures this
    WHERE NOT EXISTS (FROM failures other WHERE other.s < this.s AND other.e + 1 >= this.s)
)
SELECT start_block, max(e) AS end_block, count(*) AS failures, max(failed_at) AS last_failed_at
FROM failures ASOF JOIN openings ON s >= start_block
GROUP BY 1
