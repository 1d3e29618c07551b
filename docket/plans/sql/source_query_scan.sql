-- Five fields of the flights leaving exactly 'SEA'.
SELECT date, delay, distance, origin, destination
FROM flight_delays
WHERE origin = 'SEA'
