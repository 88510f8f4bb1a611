"""omnicx: customer-interaction analytics on Spark.

Builds wide customer-contract and action feature tables from customer,
contract, billing, claim, web and CRM sources, prepares balanced training
sets, trains and compares MLlib classifiers, and evaluates them with
distributed metrics. Every step is a DataFrame transformation or an MLlib
pipeline stage, so Catalyst plans the work and the cluster scales it.
"""

from omnicx.spec import FeatureSpec, DEFAULT_SPEC

__all__ = ["FeatureSpec", "DEFAULT_SPEC"]
