"""callsift: call-centre transcript analytics as Spark DataFrame jobs.

The package loads claim-call transcripts, labels who said what, derives a
structured record per call (names, claim and policy numbers, intent,
resolution and quality ratings), a summary and a sentiment score, and builds
reports over them. Every step is a DataFrame transformation that runs as
native Spark expressions, or as batched inference against a language model
the caller supplies.
"""

__version__ = "0.1.0"
