"""Table definitions, expressed as DataFrame transformations. `jobs` and `streaming` write the results."""
