"""Column expressions over single values, plus the HTML helper used in tasks."""
