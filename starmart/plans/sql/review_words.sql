WITH used AS (
  SELECT review, review_score, unnest(list_distinct(list_transform(
           regexp_extract_all(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''),
                              '[\p{L}\p{M}]+'), lambda w: lower(w)))) AS word
  FROM (SELECT *, row_number() OVER () AS review FROM (SELECT DISTINCT * FROM order_reviews))
)
SELECT word, count(*) AS n_reviews, count(*) FILTER (WHERE review_score <= 2) AS n_low, avg(review_score) AS avg_score
FROM used GROUP BY word
