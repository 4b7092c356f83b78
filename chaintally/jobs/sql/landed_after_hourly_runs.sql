-- uses: decode_transfer_logs, answered_polls
SELECT * FROM main.raw_transfers
UNION ALL
SELECT decoded.*
FROM decode_transfer_logs decoded JOIN answered_polls ON block_number BETWEEN head - 7200 AND head
