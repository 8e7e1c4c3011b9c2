-- Share of each session channel's sessions with at least one purchase event.
WITH buying AS (
  SELECT DISTINCT session_id FROM funnel_events WHERE event_type = 'purchase'
), visits AS (
  SELECT DISTINCT session_id, channel FROM sessions
)
SELECT v.channel, count(*) AS total_sessions, count(b.session_id) AS purchasing_sessions,
       try_divide(CAST(count(b.session_id) AS DOUBLE), count(*)) AS conversion_rate
FROM visits v LEFT JOIN buying b ON v.session_id = b.session_id
GROUP BY v.channel
ORDER BY conversion_rate DESC, v.channel ASC NULLS LAST
