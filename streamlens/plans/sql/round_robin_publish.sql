SELECT file_id, line_no, n % 3 AS partition_id, n // 3 AS msg_offset, line_text AS payload
FROM (SELECT *, row_number() OVER (ORDER BY file_id, line_no) - 1 AS n FROM producer_lines)
