WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(channel_id, '[+-]?[0-9]+') THEN TRY_CAST(channel_id AS BIGINT) END AS c_channel, CASE WHEN regexp_full_match("timestamp", '[+-]?[0-9]+') THEN TRY_CAST("timestamp" AS BIGINT) END AS c_mts,
         CASE WHEN regexp_full_match(open, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(open AS DOUBLE) END AS c_open, CASE WHEN regexp_full_match(close, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(close AS DOUBLE) END AS c_close, CASE WHEN regexp_full_match(high, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(high AS DOUBLE) END AS c_high,
         CASE WHEN regexp_full_match(low, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(low AS DOUBLE) END AS c_low, CASE WHEN regexp_full_match(volume, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(volume AS DOUBLE) END AS c_volume
  FROM candle_archive
), r AS (
  SELECT *, CASE WHEN channel_id IS NULL OR "timestamp" IS NULL OR open IS NULL OR close IS NULL OR high IS NULL
                      OR low IS NULL OR volume IS NULL THEN 'missing_cell'
                 WHEN c_channel IS NULL OR c_mts IS NULL OR c_open IS NULL OR c_close IS NULL OR c_high IS NULL
                      OR c_low IS NULL OR c_volume IS NULL THEN 'bad_number' END AS reason
  FROM t
)
SELECT row_key,
       CASE WHEN reason IS NULL THEN c_channel END AS channel_id, CASE WHEN reason IS NULL THEN c_mts END AS mts,
       CASE WHEN reason IS NULL THEN c_open END AS open, CASE WHEN reason IS NULL THEN c_close END AS close,
       CASE WHEN reason IS NULL THEN c_high END AS high, CASE WHEN reason IS NULL THEN c_low END AS low,
       CASE WHEN reason IS NULL THEN c_volume END AS volume, reason
FROM r
