"""Emporia: an e-commerce lakehouse built on Spark DataFrames.

Raw marketplace, retail, review and clickstream exports land as files, are
loaded into audited bronze tables, cleansed into silver tables with quality
flags, and modelled into a star schema with a customer-360 mart.  Every step
is a DataFrame-to-DataFrame function so Catalyst plans the whole job.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
