"""External-debt analytics on Spark: from raw releases to a star schema, dashboards and reports."""

from debtlens.datasets import Release, StagedLoad, Star

__all__ = ["Release", "StagedLoad", "Star"]
