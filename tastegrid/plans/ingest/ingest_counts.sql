-- Lines, blank lines, records and corrupt records per file.
WITH lines AS (
    SELECT entity, NOT regexp_matches(line, '\S') AS blank, try(json_type(line)) AS kind
    FROM export_lines
)
SELECT
    entity,
    count(*) AS n_lines,
    count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (NOT blank) AS n_records,
    count(*) FILTER (NOT blank AND kind IS DISTINCT FROM 'OBJECT') AS n_corrupt
FROM lines
GROUP BY entity
