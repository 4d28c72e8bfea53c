SELECT object_key, line_no, feed, verdict AS reason, line_text
FROM {{pending_lines}}
WHERE verdict NOT IN ('accepted', 'blank')
