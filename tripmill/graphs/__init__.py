"""Graph algorithms as joins and aggregations over edge lists with `source` and `target` columns.

Iterations are materialized to truncate lineage, so plans stay short and at most a few iterations
are recomputed after an executor is lost.
"""
