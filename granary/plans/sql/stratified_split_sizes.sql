-- Train and test rows per label: ceil(0.2 * rows) test rows shared by largest remainder.
WITH c AS (SELECT variety, count(*) AS n FROM seed_kernels GROUP BY variety),
f AS (SELECT variety, n, floor(n * 0.2) AS fl, n * 0.2 - floor(n * 0.2) AS rem FROM c),
r AS (
  SELECT variety, n, fl,
         row_number() OVER (ORDER BY rem DESC, variety) AS rk,
         (SELECT ceil(sum(n) * 0.2) FROM c) - sum(fl) OVER () AS left_over
  FROM f
)
SELECT variety, (n - q)::BIGINT AS train_rows, q::BIGINT AS test_rows
FROM (SELECT variety, n, fl + CASE WHEN rk <= left_over THEN 1 ELSE 0 END AS q FROM r)
