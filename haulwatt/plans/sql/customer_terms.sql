-- uses: lookup_entries
SELECT fields['customer_id'] AS customer_id,
    try_cast(fields['sla_otif_target_pct'] AS DOUBLE) AS target_pct,
    try_cast(fields['diesel_baseline_gco2_per_tonkm'] AS DOUBLE) AS diesel_gco2_per_tonkm
FROM lookup_entries
WHERE file_name = 'customers.json'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY place DESC) = 1
