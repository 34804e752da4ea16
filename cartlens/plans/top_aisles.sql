, per_aisle AS (
    SELECT a.aisle, count(*) AS n
    FROM lines l JOIN products p USING (product_id) JOIN aisles a ON a.aisle_id = p.aisle_id
    GROUP BY a.aisle
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, aisle) AS INTEGER) AS rank, aisle, n
FROM per_aisle ORDER BY n DESC, aisle LIMIT 5
