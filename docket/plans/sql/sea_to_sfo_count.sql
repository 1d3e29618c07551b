-- Number of flight rows from exactly 'SEA' to exactly 'SFO'.
SELECT count(*) AS n_rows FROM flight_delays WHERE origin = 'SEA' AND destination = 'SFO'
