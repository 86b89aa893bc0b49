SELECT *, concat_ws(',',
           if(neo_id IS NULL, 'neo_id', NULL),
           if(observation_date IS NULL, 'observation_date', NULL),
           if(absolute_magnitude_h IS NULL, 'absolute_magnitude_h', NULL)) AS missing_fields
FROM observations WHERE missing_fields != ''
