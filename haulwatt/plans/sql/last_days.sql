SELECT * FROM vehicle_days QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY report_date DESC) = 1
