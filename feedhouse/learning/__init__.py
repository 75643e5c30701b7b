"""Models trained on warehouse data: text labels, food types, adjusted ratings, recommendations, zones and matches."""
