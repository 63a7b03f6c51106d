WITH selling AS (
    SELECT category_id, asin, max(boughtinlastmonth) AS units, greatest(max(reviews), 0) AS reviews
    FROM products
    WHERE asin IS NOT NULL AND category_id IS NOT NULL
    GROUP BY category_id, asin
    HAVING units > 0
)
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY units DESC, reviews DESC, asin)::INT
           AS rank,
       asin, units, reviews, units / sum(units) OVER (PARTITION BY category_id) AS unit_share
FROM selling
QUALIFY rank <= 10
