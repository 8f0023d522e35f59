"""End-to-end jobs.  Each takes a session and the folder holding the input
tables, reads what it needs, composes operators into one plan, writes the
zones it owns and returns the result as a DataFrame."""
