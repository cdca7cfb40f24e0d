"""Time series jobs that relate temperatures to accidents."""
