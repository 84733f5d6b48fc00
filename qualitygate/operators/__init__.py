"""Table operators: duplicate handling, validation, profiling, feed audits and estimates."""
