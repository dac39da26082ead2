"""Column expressions for monetary amounts, UTC time and event-time parsing."""
