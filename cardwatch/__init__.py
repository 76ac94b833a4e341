"""cardwatch: card-payment fraud analytics on Spark.

The package cleans raw transaction, card, user, fraud-label and merchant-category
tables, joins them into one enriched ``master`` table and computes fraud KPIs,
trends, breakdowns, card and user risk summaries and classifier metrics from it.

Everything is a function from DataFrames to a DataFrame, so every step stays one
lazy plan that Catalyst can prune, push down and reorder:

* ``cardwatch.functions`` - column expressions (money, dates, flags, sectors, bins)
* ``cardwatch.sources``   - readers and writers (raw tables, label documents, formats)
* ``cardwatch.operators`` - cleaning, master enrichment, filters, analytics, metrics
* ``cardwatch.plans``     - whole jobs over a data folder (``(spark, data_dir)``)
* ``cardwatch.streaming`` - incremental versions of the cleaning and KPI jobs
"""

__version__ = "0.1.0"
