"""Reports on raw and cleaned account activity."""
