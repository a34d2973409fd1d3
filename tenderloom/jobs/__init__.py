"""End-to-end jobs that store their results. Each is safe to rerun after an interruption at any point."""
