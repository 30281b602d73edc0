-- Silver customers: cleaned CRM records, one per code.
WITH cleaned AS (
    SELECT trim(full_name) AS full_name,
           trim(regexp_replace(translate(location, '/-', ',,'), '\s*,\s*', ',', 'g')) AS loc,
           code,
           lower(replace(email, '#', '@')) AS email
    FROM crm_customers
    WHERE code IS NOT NULL
), located AS (
    SELECT full_name,
           CASE WHEN length(split_part(loc, ',', 1)) = 2
                THEN trim(split_part(loc, ',', 2)) || ',' || trim(split_part(loc, ',', 1))
                ELSE loc END AS location,
           code, email
    FROM cleaned
)
SELECT full_name, location, code, email
FROM located
QUALIFY row_number() OVER (PARTITION BY code ORDER BY email DESC NULLS LAST,
                           full_name DESC NULLS LAST, location DESC NULLS LAST) = 1
