"""End-to-end jobs. Each public job takes a session and the folder of landing tables."""
