"""Column -> Column helpers: exact rounding, time parsing and code mappings."""
