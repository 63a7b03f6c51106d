-- uses: product_moves
SELECT source AS product_id,
       row_number() OVER (PARTITION BY source ORDER BY moves DESC, target)::INT AS rank,
       target AS next_product_id, moves, share AS probability
FROM product_moves
QUALIFY rank <= 5
