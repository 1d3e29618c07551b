-- Flight records whose destination is exactly 'SFO'.
SELECT id, date, delay, distance, origin, destination
FROM flight_delays
WHERE destination = 'SFO'
