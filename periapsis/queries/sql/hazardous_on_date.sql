SELECT * FROM observations WHERE observation_date = DATE '2025-10-28' AND is_potentially_hazardous
