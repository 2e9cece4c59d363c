"""Table-to-table operators: staging, classification, roll-ups, reports and checks."""
