"""retailflow: retail order and catalogue pipelines on PySpark.

The package turns a shop's normalised transactional tables into two
analytics-ready tables and keeps them current:

* ``orders`` - a cleaned, denormalised order-line fact keyed by
  ``(order_id, variant_id)``, loaded incrementally from a watermark and
  upserted by key (``retailflow.plans.orders``, ``retailflow.sync``);
* ``products`` - a variant catalogue with each variant's latest base price
  and category levels, rebuilt on every run (``retailflow.plans.catalog``).

Everything is expressed with DataFrame operations so Catalyst can push
filters into the scans, prune columns and pick join strategies.  Reports
and data-quality checks over both tables live in ``retailflow.plans``;
``retailflow.jobs`` exposes every job as ``job(spark, source_dir)``.
"""

__version__ = "0.1.0"
