-- The 20 most frequent words, count descending then word ascending.
SELECT rank::INTEGER AS rank, word, count
FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
  FROM (SELECT word, count(*) AS count
        FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
        GROUP BY word)
)
WHERE rank <= 20
