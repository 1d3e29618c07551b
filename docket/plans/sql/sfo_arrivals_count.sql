-- Number of flight rows arriving at exactly 'SFO'.
SELECT count(*) AS n_rows FROM flight_delays WHERE destination = 'SFO'
