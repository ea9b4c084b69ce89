"""End-to-end jobs for a scheduler to run. Each is safe to rerun after a failure."""
