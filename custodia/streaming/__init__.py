"""Structured Streaming jobs over staged sales and CSV uploads landing as files."""
