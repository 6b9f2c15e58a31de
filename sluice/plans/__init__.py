"""Jobs and reports built from the operators, one module per landed source."""
