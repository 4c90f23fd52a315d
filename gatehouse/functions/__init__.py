"""Column expressions shared by the operators: identifiers, parsing, matching."""
