-- Events and distinct sessions per stored event type, funnel steps first.
SELECT event_type AS step, count(*) AS events, count(DISTINCT session_id) AS sessions
FROM funnel_events
GROUP BY event_type
ORDER BY CASE event_type WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2
                         WHEN 'checkout' THEN 3 WHEN 'purchase' THEN 4 ELSE 5 END,
         step ASC NULLS LAST
