"""Column -> Column helpers: text, strict JSON, UTC time and scoring math."""
