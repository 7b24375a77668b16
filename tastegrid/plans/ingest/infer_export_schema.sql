-- Each file's fields, with their types and how often they are filled.
WITH RECURSIVE lines AS (
    SELECT *, CASE WHEN try(json_type(line)) = 'OBJECT' THEN line END AS record
    FROM export_lines
    WHERE regexp_matches(line, '\S')
),
members AS (
    SELECT entity, []::VARCHAR[] AS path, record::JSON AS value FROM lines WHERE record IS NOT NULL
    UNION ALL
    SELECT entity, list_append(members.path, member.key), member.value
    FROM members, json_each(members.value) AS member
    WHERE json_type(members.value) = 'OBJECT'
),
fields AS (
    SELECT
        entity,
        path,
        list_distinct(list(nullif(json_type(value), 'NULL'))) AS kinds,
        count(nullif(json_type(value), 'NULL')) AS n_filled
    FROM members
    WHERE len(path) > 0
    GROUP BY entity, path
)
SELECT
    entity,
    array_to_string(path, '.') AS field_path,
    CASE
        WHEN n_filled = 0 THEN 'string'
        WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'long'
        WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
        WHEN kinds = ['BOOLEAN'] THEN 'boolean'
        WHEN kinds = ['ARRAY'] THEN 'array'
        WHEN kinds = ['OBJECT'] THEN 'struct'
        ELSE 'string' END AS field_type,
    n_filled
FROM fields
WHERE NOT EXISTS (
    FROM fields AS ancestor
    WHERE ancestor.entity = fields.entity
        AND ancestor.kinds <> ['OBJECT']
        AND len(ancestor.path) < len(fields.path)
        AND ancestor.path = fields.path[:len(ancestor.path)]
)
