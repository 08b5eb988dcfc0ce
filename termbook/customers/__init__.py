"""Customer analytics: coverage periods, profiles, account groups and deduplication."""
