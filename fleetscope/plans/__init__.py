"""Reports on the query plans that the monitored databases have stored as rows."""
