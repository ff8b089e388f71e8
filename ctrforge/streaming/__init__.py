"""File-stream jobs over the raw log with per-row lateness and replay-safe per-batch output."""
