"""End-to-end jobs run by a scheduler. Each is safe to rerun after an interruption at any point."""
