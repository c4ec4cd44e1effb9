"""Reports on the archive and crawls: data quality, changes, demand, rooms and curriculum."""
