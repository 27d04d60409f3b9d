"""Column expressions for parsing numbers, labels, text and timestamps in crash records."""
