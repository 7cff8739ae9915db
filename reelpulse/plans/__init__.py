"""Jobs: each takes a session and the folder holding the raw inputs and returns a DataFrame."""
