"""qualitygate: a Spark-native data-quality engine for landed record tables.

Given a table, a record key and a declarative rule set, a quality run

1. stamps every record with the run date,
2. collapses exact copies,
3. splits the records into keys with one distinct record (unique) and keys
   with several (duplicate, all versions set aside, no survivor),
4. marks every checked field of the unique records valid or invalid, with the
   names of the failed rules,
5. writes three partitioned Parquet outputs: ``status``, ``duplicate`` and
   ``non_duplicate``, and a per-target run report.

Everything is expressed with DataFrame operations so that Catalyst plans it and
the work scales with the cluster.  Keys that carry a large share of all rows
(placeholder ids, for example) are handled without sending their rows to a
single task.
"""

from qualitygate.spec import FieldSpec, RuleSet, Target, KNOWN_RULES

__all__ = ["FieldSpec", "RuleSet", "Target", "KNOWN_RULES"]
