"""Reading the call tables and writing result tables."""
