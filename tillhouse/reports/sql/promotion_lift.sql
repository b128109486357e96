WITH booked AS (
    SELECT full_date, promo_key, round(qty * sale.unit_price * (1 - discount_pct), 2) AS net
    FROM fact_sales AS sale
    JOIN dim_date USING (date_key) JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
), totals AS (
    SELECT offer.promo_key, (end_date - start_date + 1)::int AS window_days,
           coalesce(sum(net) FILTER (full_date >= start_date), 0) AS window_revenue,
           coalesce(sum(net) FILTER (full_date >= start_date AND booked.promo_key = offer.promo_key), 0)
               AS promoted_revenue,
           coalesce(sum(net) FILTER (full_date < start_date), 0) * window_days / 28 AS baseline_revenue
    FROM dim_promotion AS offer LEFT JOIN booked ON full_date BETWEEN start_date - 28 AND end_date
    WHERE start_date <= end_date
      AND start_date - 28 >= (SELECT min(full_date) FROM booked) AND end_date <= (SELECT max(full_date) FROM booked)
    GROUP BY offer.promo_key, start_date, end_date
)
SELECT *, window_revenue - baseline_revenue AS incremental_revenue,
       CASE WHEN baseline_revenue > 0 THEN incremental_revenue / baseline_revenue END AS lift
FROM totals
