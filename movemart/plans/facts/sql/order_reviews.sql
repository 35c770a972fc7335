SELECT order_code AS confirmation_number, mean(rating) AS order_review_score,
       count() AS number_of_order_reviews
FROM bronze_order_review
GROUP BY ALL
