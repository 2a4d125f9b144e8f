"""Column expressions and small executor-side numeric routines that process one genome or block at a time."""
