"""Table builders, stored loads and the jobs that run them."""
