-- needs: silver_customers
-- Customer dimension: location split into city, reference city and state.
SELECT code AS id, full_name AS name,
       trim(regexp_replace(split_part(location, ',', 1), '\s*\([^)]*\)', '', 'g')) AS city,
       CASE WHEN regexp_matches(split_part(location, ',', 1), '\([^)]*\)')
            THEN trim(regexp_extract(split_part(location, ',', 1), '\(([^)]*)\)', 1))
            ELSE trim(split_part(location, ',', 1)) END AS reference_city,
       trim(split_part(location, ',', 2)) AS state,
       email
FROM silver_customers
