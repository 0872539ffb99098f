"""Generic DataFrame-to-DataFrame operators that are independent of any specific table."""
