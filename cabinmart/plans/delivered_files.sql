SELECT DISTINCT ON (file_id)
    *,
    regexp_split_to_array(csv_text, '\r?\n') AS lines,
    [line FOR line IN lines[2:] IF line <> ''] AS records
FROM extract_files
