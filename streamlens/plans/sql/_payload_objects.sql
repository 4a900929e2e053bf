-- Every message, log line and service response with its readable JSON object as doc, else null.
-- The pattern matches the balanced braces, nested up to ten deep, at the start of a text.
SELECT * EXCLUDE (head), CASE WHEN json_valid(head) THEN head END AS doc
FROM (SELECT *, regexp_extract(payload, '^[ \t\r\n]*'
                                        || repeat('\{(?:[^{}"]|"(?:[^"\\]|\\.)*"|', 10)
                                        || repeat(')*\}', 10)) AS head
      FROM (SELECT *, decode(msg_value, 'replace') AS payload FROM all_messages
            UNION ALL BY NAME
            SELECT 'line' AS feed, file_id, line_text AS payload FROM producer_lines
            UNION ALL BY NAME
            SELECT 'call' AS feed, response_id, body AS payload FROM api_responses))
