"""millrace: manufacturing traceability on Spark.

Turns ERP extracts and shop-floor feeds into a property graph of node and
edge tables through repeatable upserts, chains shop-floor events into ordered
traces, compares them with the designed process, and answers production and
data-quality questions, all with DataFrame operations.
"""

__version__ = "0.1.0"
