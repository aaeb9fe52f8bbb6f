SELECT location_id, borough FROM zmap
