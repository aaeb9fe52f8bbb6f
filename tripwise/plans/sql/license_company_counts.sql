SELECT source_month,
       CASE hvfhs_license_num WHEN 'HV0002' THEN 'Juno' WHEN 'HV0003' THEN 'Uber'
            WHEN 'HV0004' THEN 'Via' WHEN 'HV0005' THEN 'Lyft' ELSE 'N/A' END AS hvfhs_company,
       COUNT(*) AS trips
FROM landing_m GROUP BY 1, 2
