"""Column expressions and NumPy routines shared by the operators. They perform no I/O or shuffles."""
