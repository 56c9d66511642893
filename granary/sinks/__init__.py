"""Writers: CSV folders, versioned tables and model storage."""
