"""Jobs: each module turns source tables into one family of results.

reports (refined reports and the shared cube), trusted (standardised tables,
zones, compaction), incremental (exactly-once file loads), ingest (landing
plans and copies), quality, contracts, catalog, refined_sql, analytics,
modeling (graph and models), pipeline (the end-to-end run) and publish
(versioned tables and manifests).
"""
