"""A PySpark marketplace lakehouse that loads landing CSV files into bronze, silver and gold layers for reporting."""

__version__ = "0.1.0"
