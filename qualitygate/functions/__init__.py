"""Column expressions: rules, verdicts, run-date stamps and record fingerprints."""
