SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CAST(month AS INTEGER) AS month, count(*) AS n_items,
       CAST(sum(total_amount) AS DECIMAL(29,2)) AS total
FROM (
  SELECT year(purchased_date) AS year, quarter(purchased_date) AS quarter,
         month(purchased_date) AS month, total_amount
  FROM fact_sales
) f
GROUP BY ROLLUP (year, quarter, month)
