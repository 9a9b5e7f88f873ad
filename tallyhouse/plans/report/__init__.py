"""The business report: its four sections, input validation and publishing."""
