"""tidemark: warehouse table upkeep on Spark.

Schema-generic DataFrame operators for typed staging, de-duplication,
incremental loads (merge, delete+insert, append, backfill), slowly changing
dimension type 2 history, data-quality checks and gates, profiling, source
freshness and run auditing, plus the HR employee jobs that compose them.
"""

from tidemark.context import RunContext

__all__ = ["RunContext"]
