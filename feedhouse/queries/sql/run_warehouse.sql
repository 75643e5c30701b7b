SELECT table_name, final_rows AS row_count FROM enforce_constraints WHERE table_name <> 'dish'
UNION ALL SELECT 'dish', count(*) FROM final_dishes
UNION ALL SELECT 'feedback_label', count(*) FROM accepted_labels
UNION ALL SELECT 'rejected_feedback_label', count(*) FROM build_feedback_labels WHERE NOT accepted
