"""End-to-end jobs. Each takes a session and the folder holding the raw tables,
writes what the job promises to write, and returns its result as a DataFrame."""
