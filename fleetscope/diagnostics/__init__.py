"""Analysis of diagnostic text dumps: latches, threads, sessions and backup logs."""
