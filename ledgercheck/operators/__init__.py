"""Row-level building blocks: typed field views, the daily running total,
the rule specifications and the verdict chain that folds them together."""
