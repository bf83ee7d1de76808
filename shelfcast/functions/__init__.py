"""Column expressions used by the operators; all run inside whole-stage codegen."""
