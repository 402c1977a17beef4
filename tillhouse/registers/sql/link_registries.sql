WITH records (register, id, name, zip) AS (
    SELECT 'flat', hsisid, facility_name, postalcode FROM registry_flat
    UNION ALL
    SELECT 'nested', record_fields.id, record_fields.premise_name, record_fields.premise_zip FROM registry_nested
),
reduced AS (
    SELECT
        register, id,
        lower(regexp_replace(name, '[^A-Za-z0-9]', '', 'g')) AS letters,
        left(trim(zip, ' '), 5) AS zip5
    FROM records
    WHERE id IS NOT NULL AND letters <> '' AND regexp_full_match(zip5, '[0-9]{5}')
)
SELECT f.id AS flat_id, n.id AS nested_id, min(levenshtein(f.letters, n.letters))::INTEGER AS edits
FROM reduced AS f
JOIN reduced AS n USING (zip5)
WHERE f.register = 'flat' AND n.register = 'nested'
GROUP BY f.id, n.id
HAVING edits <= 2
