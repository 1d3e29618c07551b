-- The five read-back fields of every flight record, as stored.
SELECT date, delay, distance, origin, destination FROM flight_delays
