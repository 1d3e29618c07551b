-- Flights from exactly 'SEA' to exactly 'SFO', five fields as stored.
SELECT date, delay, distance, origin, destination
FROM flight_delays
WHERE origin = 'SEA' AND destination = 'SFO'
