-- The postings and the records on all good lines, saying whether their source is damaged.
WITH lines AS ($parsed_lines)
SELECT 'canonical' AS source, NULL::BIGINT AS line_no, $record_columns, false AS damaged
FROM ($postings)
UNION ALL
SELECT
    file_name,
    line_no,
    $record_columns,
    file_name IN (SELECT file_name FROM lines WHERE line_status = 'bad')
FROM lines
WHERE line_status = 'good'
