WITH sold AS (
    SELECT product_key, full_date, sum(qty * sale.unit_price) AS revenue
    FROM fact_sales AS sale JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    WHERE qty > 0 GROUP BY ALL
), products AS (
    SELECT product_key, min(full_date) AS first_day, count(*) AS days_sold, sum(revenue) AS total FROM sold GROUP BY ALL
), listed AS (
    SELECT products.*, day.full_date, revenue, count(*) OVER (PARTITION BY products.product_key) AS days_listed,
           count(revenue) OVER (PARTITION BY products.product_key ORDER BY day.full_date) AS sales_so_far
    FROM products JOIN (SELECT DISTINCT full_date FROM sold) AS day ON day.full_date >= first_day
    LEFT JOIN sold ON sold.product_key = products.product_key AND sold.full_date = day.full_date
), gaps AS (
    SELECT product_key, min(full_date) AS gap_start, max(full_date) AS gap_end, count(*) AS gap_days,
           gap_end = (SELECT max(full_date) FROM sold) AS is_open,
           total::double * gap_days / days_listed AS missed_revenue
    FROM listed WHERE revenue IS NULL
    GROUP BY product_key, sales_so_far, days_sold, days_listed, total
    HAVING gap_days * days_sold >= 5 * days_listed
)
SELECT *, (SELECT coalesce(sum(page_views), 0) FROM fact_web_traffic AS visit JOIN dim_date USING (date_key)
           WHERE visit.product_key = gaps.product_key AND full_date BETWEEN gap_start AND gap_end) AS page_views
FROM gaps
