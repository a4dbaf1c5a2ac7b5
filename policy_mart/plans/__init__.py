"""Jobs of the warehouse: loads, reports, extracts, checks and analytics, each a DataFrame plan."""
