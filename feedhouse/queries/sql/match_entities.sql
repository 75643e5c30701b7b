SELECT secondary_id, primary_id, matched_on FROM deciding_matches
