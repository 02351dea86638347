"""Table-level operators: ranks and seeds, assignment, centroid updates, fits, quality."""
