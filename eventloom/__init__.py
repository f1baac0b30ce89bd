"""eventloom: daily report tables from a multi-tenant application event log, on Spark.

The library turns one event log (form, workflow and page events of many tenants)
into report tables: daily form funnels, per-field metrics, workflow process and
task throughput, the current state of workflow definitions, and page-to-page
navigation counts.  Every operator is a DataFrame-to-DataFrame function built from
Spark's own expressions, so Catalyst can prune, push down and plan them.
"""

from eventloom.schemas import EVENT_SCHEMA, REPORTS, Vocabulary

__all__ = ["EVENT_SCHEMA", "REPORTS", "Vocabulary"]
