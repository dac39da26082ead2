"""Card-transaction monitoring on PySpark: fraud alerts, a validated warehouse and reporting."""

__version__ = "0.1.0"
