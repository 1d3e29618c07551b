-- Report times as epoch milliseconds (values below 1e11 are seconds) and UTC timestamps.
SELECT id, ts, CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END AS ts_ms,
       epoch_ms(CASE WHEN ts < 100000000000 THEN ts * 1000 ELSE ts END) AS report_time
FROM plane_updates
