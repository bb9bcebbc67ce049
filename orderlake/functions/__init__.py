"""Column expressions for type casting, CSV and JSON parsing, UTC dates and id generation."""
