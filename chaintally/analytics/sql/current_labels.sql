SELECT lower(address) AS address, first(label ORDER BY labeled_at DESC, label) AS label
FROM address_labels
WHERE label IS NOT NULL
GROUP BY 1
