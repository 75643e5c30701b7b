SELECT * FROM (
    SELECT 'BU_' || user_id AS user_id, user_name, 1::BIGINT AS platform_id, row_no FROM primary_reviews
    UNION ALL SELECT 'FU_' || user_id, user_name, 2, row_no FROM secondary_reviews
) WHERE user_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY row_no) = 1
