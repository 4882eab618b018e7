"""Point-in-time database health metrics for each poll."""
