"""tidewell: travel, short-term-rental and climate analytics on Spark.

Raw tourism sheets, weather station files and per-city rental files are
cleaned into four staged tables, modelled as a star schema (three
dimensions, three facts), checked, published all or nothing, and queried
through filterable roll-up reports. Every step is a DataFrame function, so
Catalyst plans and Spark distributes the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
