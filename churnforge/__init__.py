"""churnforge: a Spark-native subscription and churn analytics warehouse.

Raw subscriber extracts and event feeds (tickets, payments, surveys, daily
seat usage, model scores) are landed, cleaned and shaped into a star schema,
monthly engagement and risk snapshots, and a library of descriptive,
diagnostic, risk, predictive and prescriptive retention questions.  Every job
is a DataFrame plan so Catalyst and adaptive execution choose the physical
strategy; nothing is collected to the driver.
"""

__version__ = "0.1.0"
