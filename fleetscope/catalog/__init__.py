"""Reports on the fleet's database catalogs: row sizes, indexes, storage and permissions."""
