SELECT row_no, @missing_to_null(COLUMNS('_id$|^user_name$|^rating$|^review_')) FROM primary_reviews
