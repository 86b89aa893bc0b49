WITH $parsed_messages
SELECT neo_id, observation_date, min(published_at) AS first_published_at, max(published_at) AS last_published_at,
       count(DISTINCT message_id) AS messages, min(miss_distance_astronomical) AS closest_astronomical
FROM flat
WHERE neo_id IS NOT NULL AND observation_date IS NOT NULL AND is_potentially_hazardous AND orbiting_body = 'Earth'
  AND miss_distance_astronomical > 0 AND miss_distance_astronomical <= 0.05
GROUP BY ALL
