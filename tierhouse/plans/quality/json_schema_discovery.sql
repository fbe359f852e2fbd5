WITH objects AS (
    SELECT file_name, line_text FROM shop_json_lines WHERE if(json_valid(line_text), json_type(line_text) = 'OBJECT', false)
)
SELECT regexp_replace(substr(node.fullkey, 3), '\[\d+\]', '[]', 'g') AS field_path,
       CASE node.type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'decimal' WHEN 'BIGINT' THEN 'integer'
                      WHEN 'UBIGINT' THEN 'integer' ELSE lower(node.type) END AS json_type,
       count(*) AS value_count, min(file_name) AS first_file
FROM objects, json_tree(line_text) node WHERE node.fullkey <> '$' GROUP BY ALL
