"""Generic DataFrame operators that do not depend on any particular table."""
