SELECT
    recordid, f.id AS dataset_id, f.premise_name AS name, f.premise_address1 AS address1,
    f.premise_address2 AS address2, f.premise_city AS city, f.premise_state AS state, f.premise_zip AS zip,
    f.premise_phone AS tel, f.opening_date AS date_start, f.closing_date AS date_end
FROM (SELECT recordid, record_fields AS f FROM registry_nested)
