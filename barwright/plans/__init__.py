"""Jobs over a folder of stored tables: feature and label builds, contract
checks and audits, ingest and exports, incremental upkeep, monitoring and
walk-forward modeling."""
