"""Generic DataFrame operators, independent of the employee schema."""
