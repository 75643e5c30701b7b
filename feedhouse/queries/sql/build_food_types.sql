SELECT min(row_no) AS first_row_no, coalesce(@whole(merchant_category_id), 0) AS food_type_id,
       merchant_category_name AS food_type_name
FROM primary_categories GROUP BY 2, 3
