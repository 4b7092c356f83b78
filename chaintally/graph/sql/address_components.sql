-- uses: payment_edges
WITH RECURSIVE links AS (
    SELECT source, target FROM payment_edges UNION SELECT target, source FROM payment_edges
),
smallest(address, component) USING KEY (address) AS (
    SELECT DISTINCT source, source FROM links
    UNION ALL
    SELECT target, min(news.component)
    FROM smallest news
    JOIN links ON source = news.address
    JOIN recurring.smallest known ON known.address = target
    WHERE news.component < known.component
    GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
