"""churnflow: Spark jobs that turn nested JSON customer records into checked, analysis-ready tables.

The library reads customer records from a message topic or a landing folder, parses them against a
fixed layout, splits them into one parent and five child tables, enforces column types, keys and
references while setting bad rows aside in a quarantine table, and joins the tables back into a
wide churn view. Every step is a DataFrame function, shared by batch and Structured Streaming.
"""

__version__ = "0.1.0"
