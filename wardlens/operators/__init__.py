"""Study-agnostic DataFrame operators, parameterized by key, time and value columns."""
