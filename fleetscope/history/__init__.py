"""Central history store: nine counter snapshot tables with a retention policy."""
