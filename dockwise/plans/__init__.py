"""End-to-end jobs: functions of (spark, table_root) that build a query's plan."""
