WITH first_lines AS (
    SELECT line_id, invoice_date, department, business_name, animal_code, patient_name, species, product_name,
           coalesce(staff_member, case_owner) AS staff,
           CASE WHEN contains(product_name, 'Neuter') THEN 'Neuter'
                WHEN contains(product_name, 'COHAT') THEN 'Dental'
                WHEN contains(product_name, 'Spay') THEN 'Spay' END AS surgery_type,
           try_strptime(invoice_date, '%Y-%m-%d %H:%M:%S') AS parsed
    FROM clinic_invoice
    WHERE staff <> 'Vendor Support' AND surgery_type IS NOT NULL
      AND business_name IS DISTINCT FROM 'Vendor Software Support'
      AND NOT contains(coalesce(patient_name, ''), 'TNR')
    QUALIFY row_number() OVER (PARTITION BY animal_code, surgery_type ORDER BY line_id) = 1
)
SELECT line_id,
       CASE WHEN strftime(parsed, '%Y-%m-%d %H:%M:%S') = invoice_date AND year(parsed) > 0 THEN parsed END
           AS invoice_time,
       department, business_name, animal_code, patient_name, species, product_name, staff, surgery_type
FROM first_lines
WHERE NOT regexp_matches(coalesce(patient_name, ''), 'TN|[Tt][Nn][Rr]')
  AND NOT regexp_matches(product_name, 'TN|[Tt][Nn][Rr]|Pre-Anestheti')
