"""DataFrame operators: flattening, closure, gold facts, measures and reports."""
