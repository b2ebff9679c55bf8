"""Column expressions and helpers shared by the operators (value rules, plan reuse, task code shipping)."""
