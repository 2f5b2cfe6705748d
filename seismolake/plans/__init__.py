"""Jobs: each builds one Catalyst plan from the lake's tables and returns its DataFrame."""
