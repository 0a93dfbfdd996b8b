"""Reports on the cleaned tables. All order statuses are included unless a report states otherwise."""
