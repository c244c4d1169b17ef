"""Column expressions for clock times, durations, labels, exact ratios and free text."""
