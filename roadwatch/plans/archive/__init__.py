"""Table maintenance for the report archive and the vehicle register."""
