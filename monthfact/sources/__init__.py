"""Reading tables and landing areas."""
