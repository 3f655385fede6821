SELECT * FROM (SELECT DISTINCT * FROM order_lines)
WHERE CAST(('0x' || substr(md5('42:sample:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.35
