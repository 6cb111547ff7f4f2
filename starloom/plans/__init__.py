"""The sales warehouse: fact, dimensions, calendar, loads and reports."""
