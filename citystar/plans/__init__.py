"""Table builders and analyses of the warehouse."""
