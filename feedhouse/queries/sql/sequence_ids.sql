SELECT row_number() OVER (ORDER BY feed, row_no) AS feedback_label_id, feed, row_no, label, rating_label, rating_id
FROM accepted_labels
