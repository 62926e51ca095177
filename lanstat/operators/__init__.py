"""Table operators: slicing, geography, reshaping, ranking and table views."""
