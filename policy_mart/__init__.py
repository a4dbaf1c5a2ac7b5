"""Insurance agency warehouse on Spark.

Delivered agency figures land as a staging table; a revenue fact and agency and
product dimensions are derived from it; reports, extracts, data-quality checks
and analytics read those tables. Everything is expressed with DataFrame
operations so that Catalyst plans it and the cluster runs it.
"""
