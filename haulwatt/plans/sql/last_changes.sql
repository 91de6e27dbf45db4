SELECT * FROM leg_changes QUALIFY row_number() OVER (PARTITION BY dispatch_id ORDER BY change_seq DESC) = 1
