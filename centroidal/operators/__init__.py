"""Table-level operators: assignment, aggregation, seeding, ordering, estimates."""
