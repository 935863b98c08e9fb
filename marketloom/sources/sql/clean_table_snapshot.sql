SELECT * REPLACE (
    regexp_replace(order_id, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS order_id,
    regexp_replace(review_comment_message, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        AS review_comment_message
)
FROM order_reviews
