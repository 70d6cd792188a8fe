"""Column expressions implementing the business rules for dates, names and amounts."""
