SELECT * FROM observations WHERE observation_date BETWEEN DATE '2025-10-01' AND DATE '2025-10-31'
