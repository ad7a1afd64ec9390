-- Incident numbers carried by both police feeds.
SELECT c.id, c.current_rows, h.history_rows, c.current_first_date, h.history_last_date
FROM (SELECT id, count(*) AS current_rows, min(occur_date) AS current_first_date
      FROM @current_incident_events@ a WHERE id IS NOT NULL GROUP BY id) c
JOIN (SELECT id, count(*) AS history_rows, max(occur_date) AS history_last_date
      FROM @historical_incident_events@ b WHERE id IS NOT NULL GROUP BY id) h
  ON c.id = h.id
