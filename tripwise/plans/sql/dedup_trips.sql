SELECT DISTINCT * FROM landing
