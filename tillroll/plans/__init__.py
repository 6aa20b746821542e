"""Table builders and query plans: silver, gold, metric views, reports, checks."""
