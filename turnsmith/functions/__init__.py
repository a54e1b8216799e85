"""Row-level column expressions used by the DataFrame operators."""
