"""barwright: Spark jobs that turn OHLCV price bars into model-ready tables.

The library validates bar deliveries against a data contract, resolves
restated and repeated bars, builds point-in-time features and next-bar labels
per symbol with DataFrame window operations, audits stored feature snapshots,
and prepares walk-forward training data.  Every public function takes and
returns Spark DataFrames, so the work is planned by Catalyst and runs on the
executors.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
