-- uses: event_history
WITH actions AS (
    SELECT DISTINCT user_id, product_id, event_time, epoch_us(event_time) AS moment,
           event_type = 'view' AS is_view
    FROM event_history
    WHERE event_type IN ('view', 'purchase')
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, product_id, event_time AS view_time,
       count(*) FILTER (is_view) OVER of_user AS user_views,
       count(*) FILTER (NOT is_view) OVER of_user AS user_purchases,
       count(*) FILTER (is_view) OVER of_product AS product_views,
       count(*) FILTER (NOT is_view) OVER of_product AS product_purchases,
       count(*) FILTER (NOT is_view) OVER next_day > 0 AS label
FROM actions
WINDOW of_user AS (PARTITION BY user_id ORDER BY moment
                   RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING),
       of_product AS (PARTITION BY product_id ORDER BY moment
                      RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING),
       next_day AS (PARTITION BY user_id, product_id ORDER BY moment
                    RANGE BETWEEN CURRENT ROW AND 86400000000 FOLLOWING)
QUALIFY is_view
