-- Located events of city 'sf' dated 2018-01-01 to 2018-05-31.
SELECT * FROM @all_events@ e
WHERE city = 'sf' AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND occur_date >= DATE '2018-01-01' AND occur_date <= DATE '2018-05-31'
