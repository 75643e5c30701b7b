SELECT * EXCLUDE (accepted) FROM build_feedback_labels WHERE accepted
