"""DataFrame -> DataFrame operators for building and maintaining the monthly fact table."""
