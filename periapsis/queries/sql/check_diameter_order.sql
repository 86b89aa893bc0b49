SELECT *, estimated_diameter_min_meters - estimated_diameter_max_meters AS excess_meters
FROM observations WHERE excess_meters > 0
