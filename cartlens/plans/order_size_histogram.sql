, sizes AS (
    SELECT CAST(t.n_lines AS DOUBLE) AS x
    FROM (SELECT DISTINCT order_id FROM orders) o JOIN order_line_totals t USING (order_id)
),
range_ends AS (
    SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM sizes
),
grid AS (
    SELECT CAST(b AS INTEGER) AS bin, lo + (b - 1) * ((hi - lo) / 20) AS bin_lo,
        lo + b * ((hi - lo) / 20) AS bin_hi, hi
    FROM range_ends, range(1, 21) r(b)
)
SELECT g.bin, g.bin_lo, g.bin_hi,
    (SELECT count(*) FROM sizes s
     WHERE s.x >= g.bin_lo AND (s.x < g.bin_hi OR (g.bin = 20 AND s.x <= g.hi))) AS n
FROM grid g
