"""Column rules and the HTML reader used by the jobs."""
