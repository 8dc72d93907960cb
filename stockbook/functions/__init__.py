"""Column expressions shared by the operators: money, text, rules and messages."""
