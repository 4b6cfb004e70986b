"""Result layouts and writers: JSON messages on result topics and CSV files."""
