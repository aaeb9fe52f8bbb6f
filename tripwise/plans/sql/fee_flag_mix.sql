SELECT congestion_surcharge_flag, tolls_flag, airport_fee_flag, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE label = 1) AS good_tips,
       (COUNT(*) FILTER (WHERE label = 1)) / COUNT(*) AS good_tip_share
FROM labelled_all GROUP BY 1, 2, 3
