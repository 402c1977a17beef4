SELECT type_description, count(*) AS record_count, string_split(type_description, ' - ')[2] AS type
FROM (SELECT record_fields.type_description FROM registry_nested)
GROUP BY type_description
