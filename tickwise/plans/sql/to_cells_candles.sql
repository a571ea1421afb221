SELECT row_key, 'values' AS family, qualifier, cell
FROM (UNPIVOT candle_archive ON channel_id, "timestamp", open, close, high, low, volume INTO NAME qualifier VALUE cell)
WHERE cell IS NOT NULL
