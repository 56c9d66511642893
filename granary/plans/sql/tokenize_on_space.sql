-- Every piece of every line split at single spaces, numbered from one.
SELECT line_id, unnest(generate_series(1, len(string_split(value, ' '))))::INTEGER AS position,
       unnest(string_split(value, ' ')) AS word
FROM text_lines
