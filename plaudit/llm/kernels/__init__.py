"""What a task computes on one bounded batch or block of rows."""
