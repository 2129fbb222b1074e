"""ductile: a PySpark-native analytics library.

Composable ``DataFrame -> DataFrame`` operators (``ductile.operators``),
column functions (``ductile.functions``), readers and writers
(``ductile.sources``), Structured Streaming loaders (``ductile.streaming``)
and the end-to-end jobs built from them (``ductile.plans``).

Every operator is lazy: it declares a logical plan and leaves physical
planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
