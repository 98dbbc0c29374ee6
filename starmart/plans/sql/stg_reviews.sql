SELECT review_id, order_id, review_score,
       review_comment_title AS comment_title,
       review_comment_message AS comment_message,
       CAST(review_creation_date AS TIMESTAMP) AS created_at,
       CAST(review_answer_timestamp AS TIMESTAMP) AS answered_at
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY review_id
           ORDER BY review_creation_date DESC NULLS FIRST,
                    review_answer_timestamp DESC NULLS LAST,
                    order_id ASC NULLS FIRST, review_score ASC NULLS FIRST,
                    review_comment_title ASC NULLS FIRST,
                    review_comment_message ASC NULLS FIRST) AS latest_rank
  FROM order_reviews
) ranked
WHERE latest_rank = 1
