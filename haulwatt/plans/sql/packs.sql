-- uses: chemistries
-- Each vehicle with the figures of its chemistry, or of NMC.
SELECT *
FROM vehicles
LEFT JOIN chemistries ON spec_chemistry = CASE
    WHEN battery_chemistry IN (SELECT spec_chemistry FROM chemistries) THEN battery_chemistry ELSE 'NMC' END
