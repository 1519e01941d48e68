"""Reports and dashboard data, computed from staging."""
