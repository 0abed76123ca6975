"""Quality-gated ingestion and rule-based monitoring of clinical-trial supply data on Spark.

The package stages landed batches, audits them against declarative checks, publishes the
valid rows and quarantines the rest with their reasons, then applies three business rules:
cold-chain breaches in temperature logs, doses given outside their window and sites falling
behind their enrollment targets. Everything is expressed as native DataFrame operations.
"""

from trialguard.config import RuleConfig

__all__ = ["RuleConfig"]
