"""screenlens: classify photographs from crystallisation screens at scale on Apache Spark.

Subpackages: ``functions`` (Column expressions), ``operators`` (DataFrame
operators), ``sources`` (file, archive, record and result-table I/O),
``models`` (featurizer, classifier, batch scoring), ``plans`` (table-level
reports and composed jobs) and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
